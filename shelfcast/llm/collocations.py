"""Collocation mining: finding phrases that occur far more often than the frequencies of their parts predict.

1. Each text shard is compiled into an automaton that counts its n-grams, as paths of the language and the words.
2. The automata are range-partitioned by prefix into ranges of roughly equal load. Each range is unioned, which sums
   the weights, and only then pruned, so all counts are exact.
3. The subphrases of frequent phrases are compiled into acceptors, partitioned alike, and composed with the counts.

This limits skew: a word or passage shared by a third of the corpus is just one path per shard, and a range boundary
can fall anywhere among the phrases starting with a frequent word. This module never collects or broadcasts counts or
candidates.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, make_valid_utf8

from shelfcast.llm.columns import iter_text_chunks, small_batches, sanitize_text
from shelfcast.llm.count_automata import END_OF_PATH, CountAutomaton, encode_symbols
from shelfcast.llm.ragged import lengths_to_offsets
from shelfcast.llm.words import byte_lookup_table, tokenize, string_array
from shelfcast.operators.ranking import with_position
from shelfcast.sources.workspace import stage

UNDETERMINED_LANGUAGE = "und"

# Phrases never span a phrase delimiter. Word delimiters only separate the words within a phrase.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_DELIMITERS = b" \t"

_IS_PHRASE_DELIMITER = byte_lookup_table(PHRASE_DELIMITERS)
_IS_WORD_BYTE = ~byte_lookup_table(PHRASE_DELIMITERS + WORD_DELIMITERS)

_SAMPLES_PER_RANGE = 32
_RANGES_PER_TASK = 4
_EXCERPT_BYTES = 200
_SHUFFLE_CHUNK_SCHEMA = "part BIGINT, automaton BINARY"
_ENTRY_SCHEMA = "path ARRAY<STRING>, weight BIGINT"


@dataclass(frozen=True)
class CountSettings:
    """Settings for counting phrases of up to ``longest`` words that occur at least ``min_count`` times in a language.

    The other settings bound memory and do not affect results: each automaton is built from ``shard_bytes`` of text,
    each range holds the n-grams of about ``range_bytes``, and an automaton is split into at most ``fan_out`` parts.
    More ranges require more shuffle levels.
    """

    longest: int = 5
    min_count: int = 100
    shard_bytes: int = 8 << 20
    range_bytes: int = 4 << 20
    fan_out: int = 256

    def __post_init__(self) -> None:
        if (
            min(
                self.longest,
                self.min_count,
                self.shard_bytes,
                self.range_bytes,
                self.fan_out - 1,
            )
            < 1
        ):
            raise ValueError(
                "All settings must be at least 1, and the fan-out at least 2"
            )


def _build_shard_paths(
    texts: pa.StringArray, languages: pa.StringArray, max_words: int
) -> tuple[pa.StringArray, np.ndarray]:
    """Return a shard's symbol table and one path per word: its language and the longest phrase starting there."""
    words = tokenize(pc.ascii_lower(texts), _IS_WORD_BYTE.view(np.uint8))
    word_strings = string_array(
        words.data[_IS_WORD_BYTE[words.data]],
        lengths_to_offsets(words.ends - words.starts),
    )
    symbols, labels = encode_symbols(pa.concat_arrays([word_strings, languages]))
    delimiter_positions = np.flatnonzero(_IS_PHRASE_DELIMITER[words.data])
    is_phrase_start = np.zeros(len(word_strings) + 1, bool)
    is_phrase_start[words.starts.searchsorted(delimiter_positions)] = is_phrase_start[
        words.offsets
    ] = True

    paths = np.full((1 + max_words, len(word_strings)), END_OF_PATH, np.int32)
    paths[0], paths[1] = (
        np.repeat(labels[len(word_strings) :], words.counts),
        labels[: len(word_strings)],
    )
    for depth in range(2, 1 + max_words):
        paths[depth, :-1] = np.where(
            is_phrase_start[1:-1], END_OF_PATH, paths[depth - 1, 1:]
        )
    return symbols, paths


def _build_shard_automata(
    settings: CountSettings, batch: pa.RecordBatch
) -> Iterator[CountAutomaton]:
    for rows, texts in iter_text_chunks(batch["text"], settings.shard_bytes):
        yield CountAutomaton.counting_prefixes(
            *_build_shard_paths(texts, batch["lang"][rows], settings.longest)
        )


def _partition_automaton(
    automaton: CountAutomaton, borders: Sequence[Sequence[str]], first_part: int = 0
) -> pa.Table:
    parts = {
        first_part + index: part.to_bytes() for index, part in automaton.split(borders)
    }
    return pa.table(
        {
            "part": pa.array(parts, pa.int64()),
            "automaton": pa.array(parts.values(), pa.binary()),
        }
    )


def _merge_automata(chunks: pa.Table) -> CountAutomaton:
    return CountAutomaton.union(
        [CountAutomaton.from_bytes(chunk.as_py()) for chunk in chunks["automaton"]]
    )


def _sample_paths(texts: DataFrame, settings: CountSettings) -> DataFrame:
    """Sample the path of the next word at evenly spaced byte offsets. Samples are only used to balance the ranges."""
    stride = math.ceil(settings.range_bytes / _SAMPLES_PER_RANGE)
    phrase_delims, word_delims = (
        "".join(f"\\x{byte:02x}" for byte in delims)
        for delims in (PHRASE_DELIMITERS, WORD_DELIMITERS)
    )
    excerpt = f"make_valid_utf8(string(substring(binary(text), at, {_EXCERPT_BYTES})))"
    lowered = (
        f"translate({excerpt}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    phrase = f"regexp_extract(IF(at = 1, ' ', '') || {lowered}, r'[{phrase_delims}{word_delims}]++([^{phrase_delims}]*+)', 1)"
    words = f"slice(regexp_extract_all({phrase}, r'[^{word_delims}]++', 0), 1, {settings.longest})"
    return (
        texts.selectExpr("*", f"int(rand(1) * {stride}) + 1 AS first")
        .where("first <= octet_length(text)")
        .selectExpr(
            "*", f"explode(sequence(first, octet_length(text), {stride})) AS at"
        )
        .selectExpr(
            f"concat(array(lang), {words}) AS path",
            "monotonically_increasing_id() AS sample",
        )
    )


class _PrefixRangePartitioner:
    """Partitions automata into path ranges that each hold about the same number of sampled paths.

    Each shuffle level splits an automaton into at most ``fan_out`` parts, so chunks stay large however many ranges
    there are. Only the first level's boundaries are collected to the driver.
    """

    def __init__(self, samples: DataFrame, fan_out: int):
        ordered = with_position(stage(samples, "samples"), ["path", "sample"], "place")
        self._borders = ordered.where(f"place % {_SAMPLES_PER_RANGE} = 0").selectExpr(
            f"place DIV {_SAMPLES_PER_RANGE} AS number", "path"
        )
        self.count = self._borders.count() + 1
        self.tasks = max(
            self.count // _RANGES_PER_TASK,
            samples.sparkSession.sparkContext.defaultParallelism,
        )
        num_levels = next(
            depth for depth in range(1, 64) if fan_out**depth >= self.count
        )
        self._fan = next(
            factor
            for factor in range(1, fan_out + 1)
            if factor**num_levels >= self.count
        )
        # The number of ranges that one part covers after each level.
        self._spans = [self._fan**level for level in reversed(range(num_levels))]
        self._first_borders = [
            row.path
            for row in self._borders.where(f"number % {self._spans[0]} = 0").collect()
        ]

    def _hop(self, chunks_df: DataFrame, span: int) -> DataFrame:
        """Subdivide parts covering ``span`` ranges, salting each ``span`` ways so a merged group is about one range in size."""
        fan_out = self._fan
        inner_borders = self._borders.where(
            f"number % {span // fan_out} = 0 AND number % {span} != 0"
        ).selectExpr(
            f"number DIV {span} AS part",
            f"explode(sequence(0, {span - 1})) AS lane",
            "path",
        )

        def merge_and_split(key, chunks, borders):
            if not len(chunks):
                return chunks.drop_columns("lane")
            return _partition_automaton(
                _merge_automata(chunks),
                borders["path"].to_pylist(),
                key[0].as_py() * fan_out,
            )

        salted = chunks_df.selectExpr("*", f"spark_partition_id() % {span} AS lane")
        left, right = (
            df.repartition(self.tasks, "part", "lane").groupBy("part", "lane")
            for df in (salted, inner_borders)
        )
        return left.cogroup(right).applyInArrow(merge_and_split, _SHUFFLE_CHUNK_SCHEMA)

    def deliver(
        self,
        df: DataFrame,
        build_automata: Callable[[pa.RecordBatch], Iterator[CountAutomaton]],
    ) -> DataFrame:
        """Build automata from ``df`` and shuffle them into chunks that each lie in one range, identified by ``part``."""
        borders = self._first_borders

        def build_and_split(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunks in map(
                    partial(_partition_automaton, borders=borders),
                    build_automata(batch),
                ):
                    yield from chunks.to_batches()

        chunks_df = df.mapInArrow(build_and_split, _SHUFFLE_CHUNK_SCHEMA)
        for span in self._spans[:-1]:
            chunks_df = self._hop(chunks_df, span)
        return chunks_df.repartition(self.tasks, "part")


class PhraseCounts:
    """Exact counts of a corpus's frequent words and phrases per ``lang``, computed eagerly on construction.

    Only ASCII letters are lower-cased; everything else is compared as is. Overlapping occurrences and duplicate rows
    all count. Null text is treated as empty, a null language as ``und``, and other columns are ignored. Texts are never
    truncated, so memory use is proportional to the longest one. An empty table yields no phrases.

    A *path* is an array of a language followed by the words of a phrase. A language-only path holds its total word count.
    """

    def __init__(self, docs: DataFrame, settings: CountSettings = CountSettings()):
        language = make_valid_utf8(
            coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANGUAGE))
        )
        texts = docs.select(language.alias("lang"), sanitize_text().alias("text"))
        self._depth = 1 + settings.longest
        self._ranges = _PrefixRangePartitioner(
            _sample_paths(texts, settings), settings.fan_out
        )

        def merge_and_prune(key, chunks):
            frequent = _merge_automata(chunks).pruned(settings.min_count)
            return pa.table({"part": [key[0]], "automaton": [frequent.to_bytes()]})

        chunks_df = self._ranges.deliver(
            texts, partial(_build_shard_automata, settings)
        )
        # Spark can exceed the batch size limit by one row, so leave headroom to avoid a tiny second shard per batch.
        with small_batches(docs.sparkSession, math.ceil(settings.shard_bytes * 7 / 8)):
            self._automata = stage(
                chunks_df.groupBy("part").applyInArrow(
                    merge_and_prune, _SHUFFLE_CHUNK_SCHEMA
                ),
                "automata",
            )

    def frequent(self) -> DataFrame:
        """Return each ``path`` that occurs at least ``min_count`` times, with its count as ``weight``."""

        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for automaton in batch["automaton"]:
                    yield from CountAutomaton.from_bytes(
                        automaton.as_py()
                    ).entries().to_batches()

        return self._automata.mapInArrow(list_entries, _ENTRY_SCHEMA)

    def look_up(self, paths: DataFrame) -> DataFrame:
        """Return the rows of ``frequent`` whose ``path`` appears in ``paths``, which may contain duplicates."""
        depth = self._depth

        def compose(query_chunks, count_chunks):
            if not (len(query_chunks) and len(count_chunks)):
                return pa.table(
                    {
                        "path": pa.array([], pa.list_(pa.string())),
                        "weight": pa.array([], pa.int64()),
                    }
                )
            return (
                _merge_automata(count_chunks)
                .composed_with(_merge_automata(query_chunks))
                .entries()
            )

        valid_paths = paths.select("path").where(
            f"size(path) <= {depth} AND array_compact(path) = path"
        )
        acceptors = self._ranges.deliver(
            valid_paths, lambda batch: [CountAutomaton.accepting(batch["path"], depth)]
        )
        return (
            acceptors.groupBy("part")
            .cogroup(self._automata.groupBy("part"))
            .applyInArrow(compose, _ENTRY_SCHEMA)
        )


def _drop_subsumed_phrases(candidates: DataFrame, threshold_percent: int) -> DataFrame:
    """Drop phrases contained in a longer phrase that has at least ``threshold_percent`` of their count.

    Checking one-word extensions is enough: any longer containing phrase includes one that is at least as frequent.
    """
    subphrase_exprs = (
        "slice(path, 1, size(path) - 1)",
        "concat(slice(path, 1, 1), slice(path, 3, size(path)))",
    )
    subphrases = candidates.selectExpr(
        f"explode(array({', '.join(subphrase_exprs)})) AS path", "a"
    )
    extension_counts = subphrases.groupBy("path").agg(F.max("a").alias("longer"))
    is_subsumed = f"100 * CAST(longer AS DECIMAL(19)) >= {threshold_percent} * CAST(a AS DECIMAL(19))"
    return (
        candidates.join(extension_counts, "path", "left")
        .where(f"({is_subsumed}) IS NOT TRUE")
        .drop("longer")
    )


def association_score(a: str, n: str, left: str, right: str) -> str:
    """Build SQL for ``floor(1000 * a * n / (left * right))``, using decimals to avoid overflow for counts under 10^17."""
    return f"(CAST({a} AS DECIMAL(38)) * {n} * 1000) DIV (CAST({left} AS DECIMAL(38)) * {right})"


def collocations(counts: PhraseCounts, subsumption_percent: int = 100) -> DataFrame:
    """Return every frequent multi-word ``phrase`` with its ``lang``, count ``a`` and association ``score``.

    The score is the minimum over all splits of the phrase into two parts with counts ``l`` and ``r``, in a language of
    ``n`` words. Ties go to the earliest split. A phrase is dropped if a longer frequent phrase containing it has at
    least ``subsumption_percent`` of its count.
    """
    candidates = stage(
        counts.frequent().where("size(path) > 2").toDF("path", "a"), "candidates"
    )
    splits = "sequence(1, size(path) - 2)"
    right_part = "concat(slice(path, 1, 1), slice(path, k + 2, size(path)))"
    # Parts are keyed by split position: k for the left part (0 is the language alone) and -k for the right part.
    parts_expr = f"""inline(concat(
        transform(sequence(0, size(path) - 2), k -> struct(k AS cut, slice(path, 1, k + 1) AS part)),
        transform({splits}, k -> struct(-k AS cut, {right_part} AS part))))"""
    phrase_parts = stage(
        _drop_subsumed_phrases(candidates, subsumption_percent).selectExpr(
            "path", "a", parts_expr
        ),
        "parts",
    )
    # Materialise both sides so that Spark can apply skew join handling to parts shared by many phrases.
    part_counts = stage(
        counts.look_up(phrase_parts.selectExpr("part AS path")).toDF("part", "weight"),
        "part-counts",
    )
    score = association_score("a", "counts[0]", "counts[k]", "counts[-k]")
    min_score_split = f"array_min(transform({splits}, k -> struct({score} AS score, k, counts[k] AS l, counts[-k] AS r)))"
    return (
        phrase_parts.join(part_counts, "part")
        .groupBy("path", "a")
        .agg(expr("map_from_entries(collect_list(struct(cut, weight))) AS counts"))
        .selectExpr("*", f"{min_score_split} AS weakest")
        .selectExpr(
            "path[0] AS lang",
            "array_join(slice(path, 2, size(path)), ' ') AS phrase",
            "a",
            "weakest.l",
            "weakest.r",
            "counts[0] AS n",
            "weakest.score",
        )
    )


def get_top_collocations(scored: DataFrame, per_language: int) -> DataFrame:
    """Return the top ``collocations`` per language with their ``rank``, ordered by score, count, then phrase bytes."""
    order = [desc("score"), desc("a"), "phrase"]
    ranked = with_position(
        stage(scored, "collocations"), order, "rank", within=["lang"]
    )
    return ranked.where(f"rank <= {per_language}").selectExpr(
        "lang", "rank", "* EXCEPT (lang, rank)"
    )
