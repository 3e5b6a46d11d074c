"""Corpus-wide counts for high-cardinality keys, with about as many keys as there are words in the corpus.

Documents are grouped into blocks of a few megabytes. Each block pre-aggregates its own keys and receives their totals
across all blocks. A block emits each key only once, so hot keys do not skew the shuffle. Counts are shuffled as
compressed chunks of sorted keys, costing a few bytes per key instead of one Spark row each. As in a tree
aggregation, a large corpus is summed over several levels, so that chunks stay large and no group receives more than
``fan_out`` of them.

Blocks and chunks depend only on the data, never on row order, so Spark can recompute any lost partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count, pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.columns import total_text_bytes
from shelfcast.llm.ragged import lengths_to_offsets
from shelfcast.operators.joins import union_by_name

_SHUFFLE_CHUNK_SCHEMA = "receiver BIGINT, sender BIGINT, keys BINARY, counts BINARY"
_RESPONSE_SCHEMA = "receiver BIGINT, sender BIGINT, counts BINARY"
_MIN_BLOCK_BYTES = 256 << 10

Columns = Mapping[str, Any]


@dataclass(frozen=True)
class BlockSizes:
    """Partitioning settings, which do not affect results. A task needs about 40 times ``text_bytes`` of memory."""

    text_bytes: int = 4 << 20
    fan_out: int = 1024

    def __post_init__(self) -> None:
        if self.text_bytes < 1 or self.fan_out < 2:
            raise ValueError("Blocks need a positive size and a fan-out of at least 2")


class KeyCounts(NamedTuple):
    """Distinct keys in ascending order, one per column, and their counts.

    Each key spans one or more rows of unsigned 64-bit hashes. ``counts`` has one row per metric.
    """

    keys: np.ndarray
    counts: np.ndarray


def distinct_keys(
    keys: np.ndarray, presorted_runs: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of ``keys`` in ascending order, and each input column's index among them."""
    order = np.argsort(keys[0], stable=presorted_runs)
    sorted_keys = keys.take(order, axis=1)
    differs = sorted_keys[:, 1:] != sorted_keys[:, :-1]
    if (differs[1:] & ~differs[0]).any():
        return np.unique(keys, axis=1, return_inverse=True)
    is_first = np.ones(len(order), bool)
    is_first[1:] = differs[0]
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_keys.compress(is_first, axis=1), inverse


def _pack(rows: np.ndarray) -> bytes:
    """Compress rows of 64-bit integers, grouping bytes by significance so that small values compress well."""
    planes = (
        np.ascontiguousarray(rows)
        .view(np.uint8)
        .reshape(len(rows), -1, 8)
        .transpose(0, 2, 1)
    )
    return bytes([len(rows)]) + zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], 8, -1
    )
    return planes.transpose(0, 2, 1).copy().view(dtype)[:, :, 0]


def _partition_counts(
    key_counts: KeyCounts, sender: int, num_groups: int, stride: int
) -> Columns:
    """Partition counts by key range. ``stride`` groups share each range, each handling a subset of the senders."""
    owner = ((key_counts.keys[0] >> 32) * np.uint64(num_groups) >> 32).astype(np.int64)
    receivers = owner // stride * stride + sender % stride
    starts = np.flatnonzero(np.diff(receivers, prepend=-1))
    parts = [slice(*bounds) for bounds in pairwise([*starts, len(receivers)])]
    return {
        "receiver": receivers[starts],
        "sender": [sender] * len(parts),
        "keys": [
            _pack(np.diff(key_counts.keys[:, part], prepend=np.uint64(0)))
            for part in parts
        ],
        "counts": [_pack(key_counts.counts[:, part]) for part in parts],
    }


def _merge_chunks(chunks: pa.Table) -> tuple[KeyCounts, list[np.ndarray]]:
    """Sum the chunks by key. Return the merged counts and, for each chunk, the indices of its keys in them."""
    keys = [
        np.cumsum(_unpack(packed, np.uint64), axis=1)
        for packed in chunks["keys"].to_pylist()
    ]
    counts = np.hstack(
        [_unpack(packed, np.int64) for packed in chunks["counts"].to_pylist()]
    )
    merged, inverse = distinct_keys(np.hstack(keys), presorted_runs=True)
    totals = np.array([np.bincount(inverse, row) for row in counts], np.int64)
    return KeyCounts(merged, totals), np.split(
        inverse, lengths_to_offsets([part.shape[1] for part in keys])[1:-1]
    )


def _unpack_totals(responses: pa.Table, request_id: int) -> np.ndarray:
    parts = (
        responses.filter(pc.equal(responses["question"], request_id))
        .sort_by("sender")["counts"]
        .to_pylist()
    )
    return (
        np.hstack([_unpack(part, np.int64) for part in parts])
        if parts
        else np.empty((1, 0), np.int64)
    )


def _apply_by_group(
    df: DataFrame,
    key: str,
    totals_dfs: Sequence[DataFrame],
    func: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Call ``func(group_id, rows, *totals)`` for each group, passing its totals from each of ``totals_dfs``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    request_ids = range(len(totals_dfs))

    def process_group(group_key, table, responses):
        totals = [_unpack_totals(responses, request_id) for request_id in request_ids]
        return pa.Table.from_pydict(
            func(group_key[0].as_py(), table, *totals), arrow_schema
        )

    if not totals_dfs:
        return df.groupBy(key).applyInArrow(
            lambda group_key, table: process_group(group_key, table, None), schema
        )
    responses_df = union_by_name(
        frame.withColumn("question", lit(i)) for i, frame in enumerate(totals_dfs)
    )
    return (
        df.groupBy(key)
        .cogroup(responses_df.groupBy("receiver"))
        .applyInArrow(process_group, schema)
    )


class Blocks:
    """Corpus rows grouped into blocks by a hash of ``doc_id``. All passes of a query reuse the same shuffle."""

    def __init__(self, docs: DataFrame, sizes: BlockSizes = BlockSizes()):
        self.text_bytes = total_text_bytes(docs)
        num_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        target_blocks = max(
            self.text_bytes / sizes.text_bytes,
            min(num_tasks, self.text_bytes / _MIN_BLOCK_BYTES),
            1,
        )
        num_levels = next(
            depth for depth in count(1) if sizes.fan_out**depth >= target_blocks
        )
        fan_out = math.ceil(target_blocks ** (1 / num_levels))
        self._count = fan_out**num_levels
        self._strides = [fan_out**level for level in reversed(range(num_levels))]
        doc_key = coalesce(col("doc_id").cast("long"), xxhash64("text"))
        self._rows = docs.withColumn("block", pmod(xxhash64(doc_key), lit(self._count)))

    def apply(
        self, func: Callable[..., Columns], schema: str, *totals_dfs: DataFrame
    ) -> DataFrame:
        """Apply ``func(block, *totals)`` to each block, passing the block's share of earlier ``totals`` results."""
        return _apply_by_group(
            self._rows, "block", totals_dfs, lambda _, *inputs: func(*inputs), schema
        )

    def totals(
        self,
        count_fn: Callable[..., KeyCounts],
        *totals_dfs: DataFrame,
        up_to: int | None = None,
    ) -> DataFrame:
        """Sum ``count_fn(block, *totals)`` over all blocks.

        Pass the result to a later pass to give each block the totals for its own keys, in the shape of its counts.
        If only small totals matter, capping them at ``up_to`` reduces the shuffle size.
        """
        num_groups = self._count

        def make_partitioner(
            get_counts: Callable[..., KeyCounts], stride: int
        ) -> Callable[..., Columns]:
            return lambda group_id, *inputs: _partition_counts(
                get_counts(*inputs), group_id, num_groups, stride
            )

        def build_responses(
            group_id: int, chunks: pa.Table, totals: np.ndarray | None = None
        ) -> Columns:
            merged, chunk_indices = _merge_chunks(chunks)
            totals = merged.counts.clip(0, up_to) if totals is None else totals
            packed = [_pack(totals.take(indices, axis=1)) for indices in chunk_indices]
            return {
                "receiver": chunks["sender"],
                "sender": [group_id] * len(packed),
                "counts": packed,
            }

        levels = [
            _apply_by_group(
                self._rows,
                "block",
                totals_dfs,
                make_partitioner(count_fn, self._strides[0]),
                _SHUFFLE_CHUNK_SCHEMA,
            )
        ]
        for stride in self._strides[1:]:
            levels.append(
                _apply_by_group(
                    levels[-1],
                    "receiver",
                    [],
                    make_partitioner(lambda chunks: _merge_chunks(chunks)[0], stride),
                    _SHUFFLE_CHUNK_SCHEMA,
                )
            )
        responses: list[DataFrame] = []
        for chunks_df in reversed(levels):
            responses = [
                _apply_by_group(
                    chunks_df, "receiver", responses, build_responses, _RESPONSE_SCHEMA
                )
            ]
        return responses[0]
