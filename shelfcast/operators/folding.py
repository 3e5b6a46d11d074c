"""Deduplicate a large table of daily SKU rows by shuffling compressed column blocks.

Nearly every key is unique, so a regular aggregation holds all of a task's rows in its hash table, spills them, and
shuffles five times their stored size. It also scatters each SKU's days across all partitions, which makes partial
aggregation ineffective for later per-SKU totals. Instead, each task deduplicates a bounded number of rows at a time
and shuffles them in blocks bucketed by SKU, so each SKU's days are contiguous in the result.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.operators.column_blocks import packed, unpack_blocks

# Pickle this module by value so that executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sizes are in stored bytes. For smaller tables, a regular aggregation finishes before a Python worker can start.
_LARGE_BYTES = 4 << 20
_BUCKET_BYTES = 4 << 20
_UNKNOWN_SIZE_BYTES = 1 << 62

_ROWS_AT_ONCE = 500_000


class DedupSpec(NamedTuple):
    """Rules for merging rows that share a ``key`` (a SKU and date columns). Null timestamps are handled as in Spark.

    The last row by ``order`` is kept, with the minimum of each ``lowest`` column and the sum of each ``summed`` column
    taken over all rows of the key. If ``compared`` is not empty, ``in_conflict`` is set when any row is already
    flagged or two rows differ in a compared column.
    """

    key: Sequence[str]
    order: Sequence[str] = ()
    compared: Sequence[str] = ()
    lowest: Sequence[str] = ()
    summed: Sequence[str] = ()


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources from plan statistics, ignoring those of unknown size."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(sources.apply(index).computeStats().sizeInBytes()))
        for index in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_BYTES)


def is_large(rows: DataFrame) -> bool:
    return _estimate_size_bytes(rows) >= _LARGE_BYTES


def _deduplicate_arrow_table(table: pa.Table, fold: DedupSpec) -> pa.RecordBatch:
    """Return the deduplicated rows sorted by ``_bucket``, with each SKU's days contiguous and in date order."""
    rows = table.combine_chunks().to_batches()[0]
    dates = (rows[name].cast(pa.int32()) for name in fold.key if name != "sku")
    key_arrays = [
        column.to_numpy()
        for column in (rows["_bucket"], rows["sku"].dictionary_encode().indices, *dates)
    ]
    order = np.lexsort(key_arrays[::-1])
    is_first = np.append(
        True, np.any([np.diff(column[order]) for column in key_arrays], axis=0)
    )
    is_last = np.append(is_first[1:], True)
    group_ids = np.cumsum(is_first) - 1
    if fold.order:
        duplicate_idx = np.flatnonzero(~(is_first & is_last))
        duplicates = (
            rows.select(fold.order)
            .take(order[duplicate_idx])
            .add_column(0, "_group", pa.array(group_ids[duplicate_idx]))
        )
        sort_keys = [(name, "ascending") for name in duplicates.column_names]
        order[duplicate_idx] = order[
            duplicate_idx[
                pc.sort_indices(
                    duplicates, sort_keys, null_placement="at_start"
                ).to_numpy()
            ]
        ]
    latest = rows.take(order[is_last])
    superseded = rows.take(order[~is_last])
    latest_idx = group_ids[~is_last]
    columns = dict(zip(latest.column_names, latest.columns))

    def aggregate_column(name: str, combine: np.ufunc, values: pa.Array) -> None:
        columns[name] = np.array(columns[name])
        combine.at(columns[name], latest_idx, np.asarray(values))

    for names, combine in ((fold.lowest, np.fmin), (fold.summed, np.add)):
        for name in names:
            aggregate_column(name, combine, superseded[name])
    if fold.compared:
        conflicts = superseded["in_conflict"]
        for name in fold.compared:
            left = latest[name].take(latest_idx)
            right = superseded[name]
            conflicts = pc.or_(
                conflicts,
                pc.coalesce(
                    pc.not_equal(left, right), pc.xor(left.is_null(), right.is_null())
                ),
            )
        aggregate_column("in_conflict", np.logical_or, conflicts)
    return pa.record_batch(columns, schema=rows.schema)


def deduplicate_rows(rows: DataFrame, fold: DedupSpec) -> DataFrame:
    """Return one row per key using a single shuffle. Each block holds at most one row per key, even for skewed keys."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        math.ceil(_estimate_size_bytes(rows) / _BUCKET_BYTES), 4 * parallelism
    )
    bucketed = rows.selectExpr(
        "*", f"int(pmod(xxhash64(sku), {num_buckets})) AS _bucket"
    )
    arrow_schema = to_arrow_schema(bucketed.schema)
    flush_threshold = _ROWS_AT_ONCE

    def build_blocks(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        deduplicated = _deduplicate_arrow_table(
            pa.Table.from_batches(buffered).cast(arrow_schema), fold
        )
        bucket_ids, starts = np.unique(
            deduplicated["_bucket"].to_numpy(), return_index=True
        )
        sizes, blocks = zip(*packed(deduplicated, [*starts, len(deduplicated)]))
        return pa.record_batch({"bucket": bucket_ids, "size": sizes, "block": blocks})

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in filter(len, batches):
            buffered.append(batch)
            if sum(map(len, buffered)) >= flush_threshold:
                yield build_blocks(buffered)
                buffered = []
        if buffered:
            yield build_blocks(buffered)

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        unpacked = unpack_blocks(
            zip(bucket["size"].to_pylist(), bucket["block"].to_pylist()), arrow_schema
        )
        return pa.table(
            _deduplicate_arrow_table(pa.table(unpacked), fold)
        ).drop_columns("_bucket")

    blocks_df = bucketed.mapInArrow(
        pack_partition, "bucket INT, size BIGINT, block BINARY"
    )
    # Repartition explicitly: Spark would size tasks by compressed bytes, which hold far more rows than it expects.
    by_bucket = blocks_df.repartitionById(math.ceil(num_buckets / 4), "bucket").groupBy(
        "bucket"
    )
    return by_bucket.applyInArrow(merge_bucket, rows.schema)
