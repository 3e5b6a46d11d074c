"""Detect benchmark items in training documents.

Sliding windows of an item's size are fingerprinted with SimHash. A multi-index search over the fingerprint blocks finds
every window-item pair within a Hamming radius, and each pair is verified by the weighted Jaccard similarity of its word
shingles. The radius and the number of fingerprints are derived from the threshold and the target recall. Benchmark
items are broadcast to the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from shelfcast.llm.columns import sanitize_text, with_text_columns
from shelfcast.llm.groups import with_group_aggregates
from shelfcast.llm.item_search import FingerprintSearch, IndexSearch, BenchmarkItems
from shelfcast.llm.ragged import lengths_to_offsets
from shelfcast.llm.words import ALPHANUMERIC, Words, tokenize, hash_windows
from shelfcast.sources.workspace import new_scratch_path, stage, stage_with_metrics

# These scripts have no word delimiters, so each character is treated as a word.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*"
)

_MATCHES_TYPE = "ARRAY<STRUCT<item_id: BIGINT, first_word: BIGINT, n_words: BIGINT, similarity: DOUBLE>>"

# Every search looks up the variants of the items' fingerprint blocks, so use large chunks to amortise that cost.
_SEARCH_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class MatchSettings:
    """Settings for benchmark matching.

    A window matches if its similarity is at least ``threshold``. Shingles are short, so an edit affects only a few.

    A window exactly at the threshold is found with a probability of about ``recall``. More similar windows are more
    likely to be found, and exact copies always are. A recall of 1 generates candidates from an inverted index instead,
    which has no false negatives.

    About ``shingles_per_pass`` shingles are broadcast at a time, at 16 bytes each. A larger benchmark requires several
    sequential passes over the texts, whose matches are joined back to the documents.
    """

    shingle_words: int = 2
    threshold: float = 0.6
    recall: float = 0.99
    shingles_per_pass: int = 1 << 21

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not (
            0 < self.threshold <= 1 and 0 < self.recall <= 1
        ):
            raise ValueError(
                "A shingle needs a word, and threshold and recall must lie between 0 and 1"
            )


def _tokenize(texts: pa.StringArray) -> Words:
    """Split texts into case-folded alphanumeric runs, or single characters for scripts without spaces."""
    casefolded = pa.array([text.casefold() for text in texts.to_pylist()], pa.string())
    normalised = pc.replace_substring_regex(casefolded, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return tokenize(
        pc.replace_substring_regex(normalised, _UNSPACED_SCRIPT_PATTERN, r" \0 "),
        ALPHANUMERIC,
    )


def _extract_passages(
    texts: pa.StringArray, settings: MatchSettings, excerpt_shingles: int | None
) -> dict[str, list]:
    """Return each item's passages to search for, as shingles of ``width`` words (capped at the item's word count)."""
    words = _tokenize(texts)
    hashes = words.hashes()
    widths = np.minimum(words.counts, settings.shingle_words)
    passages: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
    for item in np.flatnonzero(widths):
        shingles = hash_windows(
            hashes[words.offsets[item] : words.offsets[item + 1]], widths[item]
        ).view(np.int64)
        if excerpt_shingles is None:
            passages[item] = [shingles]
        elif (last := len(shingles) - excerpt_shingles) > 0:
            # Keep the stride small enough that the shortest matching excerpt fits in one passage, wherever it starts.
            stride = max(
                1,
                int(
                    excerpt_shingles
                    * min((1 - settings.threshold) / (1 + settings.threshold), 1 / 4)
                ),
            )
            passages[item] = [
                shingles[start : start + excerpt_shingles]
                for start in (*range(0, last, stride), last)
            ]
    return {"width": widths.tolist(), "passages": passages}


def _build_weighted_shingles(
    benchmark: DataFrame, settings: MatchSettings, excerpt_shingles: int | None
) -> tuple[DataFrame, int]:
    """Return one row per shingle of each passage, and the row count. Shingles common to many items are downweighted."""
    items = with_text_columns(
        benchmark.select(col("item_id").cast("long"), "text"),
        lambda texts: _extract_passages(texts, settings, excerpt_shingles),
        "width BIGINT, passages ARRAY<ARRAY<BIGINT>>",
    )
    passages = items.selectExpr(
        "item_id",
        "width",
        "xxhash64(item_id, passages) AS item",
        "explode(passages) AS shingles",
    )
    shingles = passages.distinct().selectExpr(
        "* EXCEPT (shingles)",
        "xxhash64(item, shingles) AS passage",
        "size(shingles) AS size",
        "explode(shingles) AS shingle",
    )
    shingles, metrics = stage_with_metrics(shingles, "shingles")
    # Count items rather than passages, since an item's overlapping passages would inflate a shingle's frequency.
    weight_expr = "1 / (1 + ln(count(DISTINCT item))) AS weight"
    return (
        with_group_aggregates(shingles, "shingle", "passage", weight_expr).drop("item"),
        metrics["rows"],
    )


def _broadcast_items(shingles: DataFrame) -> Broadcast:
    """Broadcast one tuple of ``BenchmarkItems`` fields per shingle width."""
    table = shingles.toArrow().sort_by(
        [(name, "ascending") for name in ("size", "passage")]
    )
    by_width = []
    for width in pc.unique(table["width"]).to_pylist():
        rows = table.filter(pc.field("width") == width)
        passage_ids, hashes, weights = (
            rows[name].to_numpy() for name in ("passage", "shingle", "weight")
        )
        offsets = np.concatenate(
            [[0], np.flatnonzero(passage_ids[1:] != passage_ids[:-1]) + 1, [len(rows)]]
        )
        item_ids = rows["item_id"].take(offsets[:-1]).to_pylist()
        by_width.append((width, item_ids, hashes.view(np.uint64), weights, offsets))
    return shingles.sparkSession.sparkContext.broadcast(by_width)


class _Matcher:
    """Match texts against items of all widths and sizes, tokenising and hashing each text only once."""

    def __init__(self, broadcast: Broadcast, settings: MatchSettings, column: str):
        self._shared = broadcast
        self._settings = settings
        self._column = column

    @cached_property
    def _searches(self) -> list[tuple[BenchmarkItems, FingerprintSearch | IndexSearch]]:
        threshold = self._settings.threshold
        recall = self._settings.recall
        return [
            (
                items,
                (
                    FingerprintSearch(items, threshold, recall)
                    if recall < 1
                    else IndexSearch(items, threshold)
                ),
            )
            for items in map(BenchmarkItems._make, self._shared.value)
        ]

    def __call__(self, texts: pa.StringArray) -> dict[str, list]:
        words = _tokenize(texts)
        hashes = words.hashes()
        best_matches = [{} for _ in range(len(texts))]
        for items, search in self._searches:
            shingles = hash_windows(hashes, items.width)[
                words.window_starts(items.width)
            ]
            offsets = lengths_to_offsets(words.window_counts(items.width))
            for item, starts, sizes in search.candidates(shingles, offsets):
                similarities = items.similarities(item, shingles, starts, sizes)
                docs, is_match = (
                    offsets.searchsorted(starts, "right") - 1,
                    similarities >= self._settings.threshold,
                )
                columns = (
                    docs,
                    starts - offsets[docs],
                    sizes + items.width - 1,
                    similarities,
                )
                for doc, first_word, n_words, similarity in zip(
                    *(column[is_match].tolist() for column in columns)
                ):
                    current_best = best_matches[doc].get((items.width, item))
                    if not current_best or (similarity, current_best[1]) > (
                        current_best[3],
                        first_word,
                    ):
                        best_matches[doc][items.width, item] = (
                            items.item_ids[item],
                            first_word,
                            n_words,
                            similarity,
                        )
        return {
            self._column: [list(doc_matches.values()) for doc_matches in best_matches]
        }


def _search_documents(
    docs: DataFrame, broadcast: Broadcast, settings: MatchSettings, column: str
) -> DataFrame:
    result = with_text_columns(
        docs,
        _Matcher(broadcast, settings, column),
        f"{column} {_MATCHES_TYPE}",
        _SEARCH_CHUNK_BYTES,
    )
    return result.withColumn(column, sort_array(column))


def _search_in_passes(
    docs: DataFrame,
    shingles: DataFrame,
    num_passes: int,
    settings: MatchSettings,
    column: str,
) -> DataFrame:
    """Search in several passes, each of which writes its matches keyed by text digest and destroys its broadcast."""
    spark = docs.sparkSession
    digest = sha2(sanitize_text(), 256).alias("digest")
    path = new_scratch_path(spark, "matches")
    shingles = stage(shingles, "weighted")
    for pass_id in range(num_passes):
        broadcast = _broadcast_items(
            shingles.where(f"pmod(passage, {num_passes}) = {pass_id}")
        )
        matched = _search_documents(
            docs.select("text"), broadcast, settings, "found"
        ).where("size(found) > 0")
        matched.select(
            digest, lit(pass_id).alias("pass"), "found"
        ).distinct().write.parquet(path, mode="append")
        broadcast.destroy()
    by_digest = (
        spark.read.parquet(path)
        .groupBy("digest")
        .agg(expr("flatten(collect_list(found)) AS found"))
    )
    # Materialise the matches so Spark can broadcast them if small, or else split a join skewed by duplicate texts.
    joined = docs.select(struct("*").alias("row"), digest).join(
        stage(by_digest, "matches"), "digest", "left"
    )
    matches = sort_array(coalesce("found", array().cast(_MATCHES_TYPE)))
    return joined.select(col("row").withField(column, matches).alias("row")).select(
        "row.*"
    )


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings,
    column: str,
    excerpt_shingles: int | None = None,
) -> DataFrame:
    shingles, num_shingles = _build_weighted_shingles(
        benchmark, settings, excerpt_shingles
    )
    if num_shingles <= settings.shingles_per_pass:
        return _search_documents(docs, _broadcast_items(shingles), settings, column)
    return _search_in_passes(
        docs,
        shingles,
        math.ceil(num_shingles / settings.shingles_per_pass),
        settings,
        column,
    )


def with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Add ``matches``, with one window per matched item of ``benchmark`` (item_id, text), and a ``contaminated`` flag.

    Every item with at least one word is searched for, using windows of the item's own length. Each match contains the
    ``item_id``, the window's zero-based ``first_word``, its ``n_words`` (which callers can use to discount common
    phrases) and the ``similarity``. The most similar window found is reported, with ties broken by earliest position.

    Case, punctuation and whitespace are ignored. In scripts without spaces, such as Chinese, each character is a word.
    Null and empty texts never match on either side, duplicate items count once, and an item without an id is reported
    with a null ``item_id``.
    """
    return _with_matches(docs, benchmark, settings, "matches").withColumn(
        "contaminated", size("matches") > 0
    )


def with_benchmark_excerpts(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    excerpt_shingles: int = 64,
) -> DataFrame:
    """Add ``excerpts``: like ``matches``, but for overlapping passages of items longer than ``excerpt_shingles``.

    Similarity is measured against a single passage and does not reflect the rest of the item.
    """
    return _with_matches(docs, benchmark, settings, "excerpts", excerpt_shingles)
