"""Self-join documents on the Jaccard similarity of their word n-gram sets, using MinHash LSH.

1. Exact duplicates are collapsed into one representative.
2. Representatives are shuffled by band hash. Those that share an LSH bucket are candidates.
3. Related candidates are partitioned into *cells* of bounded size. A *tile* is one cell, or two cells that share a
   bucket, restricted to the documents that have a candidate there. Each text is therefore shuffled once per tile, not
   once per band or pair, and a large group of near duplicates is split across many tiles.
4. Each candidate pair belongs to exactly one tile, where it is verified against the full n-gram sets.

Pairs are only materialized within a tile. Counting the links among ``g`` distinct near duplicates still takes
``g * g / 2`` comparisons, which the tiles distribute across the cluster. Computing only the duplicate classes
(connected components) skips comparisons between documents already known to be in the same class.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, sha1, struct, unhex, xxhash64

from shelfcast.functions.literals import exprs
from shelfcast.llm.columns import iter_text_chunks, sanitize_text, with_text_columns
from shelfcast.llm.groups import connected_components, with_group_aggregates
from shelfcast.llm.ragged import list_array, lengths_to_offsets, ranges, reduce_lists
from shelfcast.llm.words import splitmix64, hash_pairs, tokenize, hash_windows
from shelfcast.sources.workspace import stage

# Fixed per-document overhead, in n-grams, used to size cells. It also caps the number of short documents per cell.
_DOCUMENT_WEIGHT = 512
_MIN_CELL_FRACTION = 1 / 8


@dataclass(frozen=True)
class JoinSettings:
    """Join parameters. Documents are linked if their ``ngram_words``-gram sets have similarity >= ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``; more similar pairs with higher probability.
    ``max_hashes`` caps the MinHash signature length, and ``cell_ngrams`` bounds the amount of work per task.
    """

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    cell_ngrams: int = 1 << 19

    def __post_init__(self) -> None:
        if self.ngram_words < 1 or not (
            0 < self.threshold <= 1 and 0 < self.recall < 1
        ):
            raise ValueError(
                "An n-gram needs a word, and threshold and recall must lie between 0 and 1"
            )

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), using the most rows that meet the recall to minimize false positives."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            miss_prob = 1 - self.threshold**rows_per_band
            if miss_prob ** (self.max_hashes // rows_per_band) <= 1 - self.recall:
                return (
                    math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1
                ), rows_per_band
        raise ValueError(
            f"A recall of {self.recall} needs more than {self.max_hashes} hashes"
        )


def _hash_ngrams(texts: pa.StringArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened n-gram hashes and per-text offsets. Short texts are padded to one n-gram."""
    words = tokenize(texts)
    starts = words.offsets[:-1] + np.arange(len(texts)) * (size - 1)
    padded = np.zeros(len(words.starts) + len(texts) * (size - 1), np.uint64)
    padded[ranges(starts, words.counts)] = words.hashes()
    counts = np.maximum(words.window_counts(size), words.counts > 0)
    return hash_windows(padded, size)[ranges(starts, counts)], lengths_to_offsets(
        counts
    )


def _compute_band_hashes(
    texts: pa.StringArray, ngram_words: int, bands: int, rows: int
) -> dict[str, pa.Array]:
    hashes, offsets = _hash_ngrams(texts, ngram_words)
    counts = np.diff(offsets)
    hashes32 = (hashes >> 32).astype(np.uint32)
    starts = offsets[:-1][counts > 0]
    # An affine map a * x + b with odd a is a permutation of the 32-bit integers.
    permutations = (
        splitmix64(np.arange(bands * rows)).view(np.uint32).reshape(-1, 2) | 1
    )
    minhashes = np.array(
        [np.minimum.reduceat(hashes32 * a + b, starts) for a, b in permutations],
        np.uint64,
    )
    signature = splitmix64(np.arange(bands))[:, None]
    for row in minhashes.reshape(rows, bands, len(starts)):
        signature = hash_pairs(signature, row)
    band_hashes = list_array(
        signature.T.ravel().view(np.int64), lengths_to_offsets(bands * (counts > 0))
    )
    return {"ngrams": counts, "bands": band_hashes}


def _encode_ngram_sets(
    texts: pa.StringArray, ngram_words: int
) -> tuple[list[np.ndarray], int]:
    """Return each text's n-gram set as dense integer ids, along with the number of distinct n-grams."""
    ngram_sets = []
    for _, chunk in iter_text_chunks(texts):
        hashes, offsets = _hash_ngrams(chunk, ngram_words)
        ngram_sets += [
            np.unique_counts(text_hashes).values
            for text_hashes in np.split(hashes, offsets[1:-1])
        ]
    unique_hashes, ngram_ids = np.unique(
        np.concatenate(ngram_sets), return_inverse=True
    )
    return np.split(
        ngram_ids, lengths_to_offsets(list(map(len, ngram_sets)))[1:-1]
    ), len(unique_hashes)


def _verify_candidates(
    tile: pa.Table, is_single_cell: bool, settings: JoinSettings
) -> np.ndarray:
    """Return the tile's symmetric Jaccard similarity matrix, with 0 for pairs that are not linked."""
    cells = tile["cell"].to_numpy()
    is_candidate = np.zeros((len(tile), len(tile)), bool)
    for band in (
        tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1).T
    ):
        is_candidate |= band[:, None] == band
    is_candidate = np.triu(
        is_candidate & (is_single_cell | (cells[:, None] != cells)), 1
    )

    ngram_sets, vocab_size = _encode_ngram_sets(
        tile["text"].combine_chunks(), settings.ngram_words
    )
    sizes = np.array(list(map(len, ngram_sets)))
    is_member = np.zeros(vocab_size, bool)
    similarity = np.zeros(is_candidate.shape)
    for doc in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(is_candidate[doc])
        is_member[ngram_sets[doc]] = True
        is_shared = is_member[
            np.concatenate([ngram_sets[candidate] for candidate in candidates.tolist()])
        ]
        is_member[ngram_sets[doc]] = False
        intersection = reduce_lists(is_shared, lengths_to_offsets(sizes[candidates]))
        similarity[doc, candidates] = intersection / (
            sizes[doc] + sizes[candidates] - intersection
        )
    similarity[similarity < settings.threshold] = 0
    return similarity + similarity.T


def _extract_tile_links(tile: pa.Table, similarity: np.ndarray) -> pa.Table:
    ids, (left, right) = tile["doc_id"].to_numpy(), np.nonzero(np.triu(similarity))
    return pa.table(
        {
            "doc_id": ids[left],
            "other_id": ids[right],
            "similarity": similarity[left, right],
        }
    )


def _summarize_tile(tile: pa.Table, similarity: np.ndarray) -> pa.Table:
    """Return each linked document's root (minimum connected id in the tile) and link count, including duplicates."""
    ids, (src, dst) = tile["doc_id"].to_numpy(), np.nonzero(similarity)
    roots = np.arange(len(ids))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    link_counts = np.bincount(src, tile["copies"].to_numpy()[dst], len(ids)).astype(
        np.int64
    )
    return pa.table({"doc_id": ids, "root": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _with_text_digest(docs: DataFrame) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).dropna()
    return texts.withColumn("digest", unhex(sha1("text")))


def _propagate_min_label(buckets: DataFrame) -> DataFrame:
    """Drop singleton buckets and set each document's ``home`` label to the minimum label across its buckets."""
    shared = with_group_aggregates(
        buckets, "band", "doc_id", "min(home) AS nearest", min_rows=2
    )
    return stage(
        shared.selectExpr(
            "doc_id", "band", "min(nearest) OVER (PARTITION BY doc_id) AS home"
        ),
        "bands",
    )


class JaccardJoin:
    """Find near duplicates within a corpus. The constructor generates candidates and the methods verify them.

    Words are split on ASCII whitespace and compared without normalization; n-grams are compared by 64-bit hash. A text
    with too few words counts as one n-gram, and a text with no words has no links. Documents are keyed by ``doc_id``:
    rows with a null id are ignored, and only one text is used for rows that share an id. Other columns are ignored.
    """

    def __init__(self, docs: DataFrame, settings: JoinSettings = JoinSettings()):
        self._texts = _with_text_digest(docs)
        self._settings = settings
        self._members = stage(self._fold_copies(self._signatures()), "members")
        self._tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

        # The ``home`` labels affect only partitioning, not the resulting links. Two rounds of label propagation
        # co-locate most near duplicates and, unlike connected components, cannot chain unrelated documents together.
        buckets = self._members.selectExpr(
            "doc_id", "explode(bands) AS band", "doc_id AS home"
        )
        self._buckets = _propagate_min_label(_propagate_min_label(buckets))
        labelled = (
            self._buckets.select("doc_id", "home")
            .distinct()
            .join(self._members, "doc_id")
        )
        with_texts = self._texts.join(
            stage(labelled, "homes"), ["doc_id", "digest"]
        ).dropDuplicates(["doc_id", "digest"])
        self._candidates = stage(with_texts, "candidates")

    def _signatures(self) -> DataFrame:
        lsh_params = self._settings.ngram_words, *self._settings.banding()
        signatures = with_text_columns(
            self._texts,
            lambda texts: _compute_band_hashes(texts, *lsh_params),
            "ngrams BIGINT, bands ARRAY<BIGINT>",
        )
        row_num = expr("row_number() OVER (PARTITION BY doc_id ORDER BY digest)")
        return stage(
            signatures.drop("text")
            .withColumn("row", row_num)
            .where("row = 1")
            .drop("row"),
            "signatures",
        )

    @staticmethod
    def _fold_copies(signatures: DataFrame) -> DataFrame:
        grouped = with_group_aggregates(
            signatures, "digest", "doc_id", "min(doc_id) AS first", "count(*) AS copies"
        )
        return grouped.selectExpr(
            "doc_id",
            "digest",
            "ngrams",
            "IF(ngrams > 0, first, doc_id) AS representative",
            "IF(ngrams > 0, copies, 1) AS copies",
            "IF(doc_id = first, bands, NULL) AS bands",
        )

    def _in_cells(self, candidates: DataFrame) -> DataFrame:
        """Hash-partition each ``home`` group into ``parts`` partitions, each identified by a ``cell`` id.

        Cells stay small until there are enough tiles to occupy all tasks, then grow so texts are shuffled less often.
        """
        full_cells = f"sum(ngrams + {_DOCUMENT_WEIGHT}) / {self._settings.cell_ngrams}"
        small_cells = (
            f"least({full_cells} / {_MIN_CELL_FRACTION}, 2 * sqrt({self._tasks}))"
        )
        sized = with_group_aggregates(
            candidates,
            "home",
            "doc_id",
            f"ceil(greatest({full_cells}, {small_cells})) AS parts",
        )
        return sized.selectExpr(
            "*", "pmod(xxhash64(doc_id), parts) AS part", "xxhash64(home, part) AS cell"
        )

    def _all_tiles(self, candidates: DataFrame) -> DataFrame:
        """Return each candidate's ``cell`` and ``partners``, the cells where it has candidates outside its ``circle``.

        Documents with the same ``circle`` are already known to be connected and need not be compared with each other.
        The column is null for most documents.
        """
        cells = self._in_cells(candidates).select("doc_id", "cell", "circle")
        buckets = stage(self._buckets.drop("home").join(cells, "doc_id"), "cells")
        bucket_cells = buckets.selectExpr(
            "band", "cell", "circle AS other_circle"
        ).distinct()
        partner_cells = (
            bucket_cells.join(buckets.select("band", "circle").distinct(), "band")
            .where("(circle = other_circle) IS NOT TRUE")
            .groupBy(xxhash64("band", "circle").alias("asker"))
            .agg(collect_set("cell").alias("cells"))
        )
        return (
            buckets.withColumn("asker", xxhash64("band", "circle"))
            .join(stage(partner_cells, "partners"), "asker")
            .groupBy("doc_id")
            .agg(
                *exprs(
                    "min(cell) AS cell",
                    "array_distinct(flatten(collect_list(cells))) AS partners",
                )
            )
        )

    def _uncircled(self) -> DataFrame:
        return self._candidates.selectExpr(
            "doc_id", "ngrams", "home", "bigint(NULL) AS circle"
        )

    def _first_tiles(self) -> DataFrame:
        """Return tiles that compare each large group against its first cell only, which takes linear time."""
        partners = "IF(part = 0, sequence(1, parts - 1), array(0L))"
        large = self._in_cells(self._uncircled()).where("parts > 2")
        return large.selectExpr(
            "doc_id",
            "cell",
            f"transform({partners}, other -> xxhash64(home, other)) AS partners",
        )

    def _verified(
        self,
        tiles: DataFrame,
        build_output: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        settings = self._settings

        def verify_tile(cell_pair, tile):
            tile = tile.sort_by("doc_id")
            return build_output(
                tile, _verify_candidates(tile, cell_pair[0] == cell_pair[1], settings)
            )

        # Tiles are small in bytes but CPU-heavy, so repartition explicitly to stop AQE from coalescing partitions.
        return (
            self._candidates.join(tiles, "doc_id")
            .selectExpr(
                "doc_id",
                "text",
                "copies",
                "bands",
                "cell",
                "explode(partners) AS partner",
            )
            .selectExpr(
                "* EXCEPT (partner)",
                "least(cell, partner) AS low",
                "greatest(cell, partner) AS high",
            )
            .repartition(self._tasks, "low", "high")
            .groupBy("low", "high")
            .applyInArrow(verify_tile, schema)
        )

    def _summaries(self, tiles: DataFrame) -> DataFrame:
        return stage(
            self._verified(
                tiles, _summarize_tile, "doc_id BIGINT, root BIGINT, links BIGINT"
            ),
            "tiles",
        )

    def _per_document(
        self, per_representative: DataFrame, *extra_exprs: str
    ) -> DataFrame:
        # Materialize first so that Spark can split the skewed join when a text has very many exact duplicates.
        staged = stage(
            per_representative.withColumnRenamed("node", "representative"), "linked"
        )
        return self._members.join(staged, "representative", "left").selectExpr(
            "doc_id", "coalesce(component, representative) AS class_id", *extra_exprs
        )

    def membership(self) -> DataFrame:
        """Return each ``doc_id`` and its ``representative``, the smallest id with identical text."""
        return self._members.select("doc_id", "representative")

    def links(self) -> DataFrame:
        """Return one row per linked pair of representatives: ``doc_id``, the larger ``other_id`` and ``similarity``."""
        tiles = self._all_tiles(self._uncircled())
        return self._verified(
            tiles,
            _extract_tile_links,
            "doc_id BIGINT, other_id BIGINT, similarity DOUBLE",
        )

    def classes_with_link_counts(self) -> DataFrame:
        """Like ``classes``, but add ``n_links``, the number of linked documents including exact duplicates."""
        summaries = self._summaries(self._all_tiles(self._uncircled()))
        link_counts = summaries.groupBy(col("doc_id").alias("node")).agg(
            F.sum("links").alias("links")
        )
        linked = link_counts.join(
            connected_components(summaries, "doc_id", "root"), "node", "left"
        )
        return self._per_document(linked, "copies - 1 + coalesce(links, 0) AS n_links")

    def classes(self) -> DataFrame:
        """Return each ``doc_id`` and its ``class_id``, the smallest id in its connected component of the link graph.

        The first pass connects most of each large group. Each resulting component becomes a ``circle`` with its own
        ``home`` label, and the second pass verifies every candidate pair that is not within a single such component.
        """
        first_pass = self._summaries(self._first_tiles())
        components = connected_components(first_pass, "doc_id", "root").toDF(
            "doc_id", "circle"
        )
        candidates = self._uncircled().drop("circle").join(components, "doc_id", "left")
        candidates = candidates.withColumn(
            "home", expr("IF(circle IS NULL, home, xxhash64(circle))")
        )
        edges = first_pass.union(self._summaries(self._all_tiles(candidates)))
        return self._per_document(connected_components(edges, "doc_id", "root"))


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row per near-duplicate class, the one with the smallest id. Rows with a null id are all kept."""
    canonical_ids = (
        JaccardJoin(docs, settings)
        .classes()
        .where("doc_id = class_id")
        .select("doc_id")
    )
    rows = docs.select(
        col("doc_id").cast("long"),
        sha1(sanitize_text()).alias("digest"),
        struct("*").alias("row"),
    )
    deduplicated = (
        rows.join(canonical_ids, "doc_id", "left_semi")
        .withColumn(
            "repeat", expr("row_number() OVER (PARTITION BY doc_id ORDER BY digest)")
        )
        .where("repeat = 1")
    )
    return deduplicated.select("row.*").union(docs.where("doc_id IS NULL"))
