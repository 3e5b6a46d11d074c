"""Global row numbers and running totals without a single-partition sort.

The table is range-partitioned and rows are numbered within each partition. Only per-partition totals are
collected to the driver, and they provide the offsets that turn local values into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame

from shelfcast.functions.literals import exprs
from shelfcast.operators.joins import join_group_totals
from shelfcast.sources.workspace import stage

# ``monotonically_increasing_id`` stores the row number within the partition in the lower 33 bits.
_ROW_BITS = 33

Order = Sequence[Column | str]


def _stage_range_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and number the rows, then stage them, since sampled bounds could change on recomputation."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = partitioned.selectExpr(
        "*",
        "spark_partition_id() AS _range",
        f"monotonically_increasing_id() % {1 << _ROW_BITS} + 1 AS _row",
    )
    return stage(numbered, "ranges")


def _partition_offset_exprs(
    partitioned: DataFrame, **aggregates: str
) -> dict[str, str]:
    """Return, for each named aggregate, a SQL expression for its sum over all partitions before the row's own."""
    per_partition = partitioned.groupBy("_range").agg(
        *exprs(*(f"{sql} AS {name}" for name, sql in aggregates.items()))
    )
    totals = {row["_range"]: row for row in per_partition.collect()}
    offsets = {}
    for name, sql_type in per_partition.dtypes[1:]:
        amounts = (
            totals[index][name] if index in totals else 0
            for index in range(max(totals, default=0))
        )
        offset_literals = ", ".join(
            f"'{offset!r}'" for offset in accumulate(amounts, initial=0)
        )
        offsets[name] = f"CAST(array({offset_literals}) AS ARRAY<{sql_type}>)[_range]"
    return offsets


def with_position(
    df: DataFrame, order_by: Order, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number, either globally or ``within`` groups of any size.

    ``order_by`` must produce no ties, and the grouping columns must not be null.
    """
    partitioned = _stage_range_partitions(df, [*within, *order_by])
    offsets = _partition_offset_exprs(partitioned, rows="count(*)")
    ranked = partitioned.selectExpr(
        "* EXCEPT (_range, _row)", f"{offsets['rows']} + _row AS {output_col}"
    )
    if not within:
        return ranked
    group_starts = ranked.groupBy(*within).agg(*exprs(f"min({output_col}) AS _start"))
    return join_group_totals(ranked, group_starts, within).selectExpr(
        f"* EXCEPT ({output_col}, _start)", f"{output_col} - _start + 1 AS {output_col}"
    )


def with_running_total(df: DataFrame, order_by: Order, amount: str) -> DataFrame:
    """Add ``position``, the exclusive running sum ``total_before`` and ``grand_total`` for a non-null ``amount``."""
    partitioned = _stage_range_partitions(df, order_by)
    offsets = _partition_offset_exprs(
        partitioned, rows="count(*)", amount=f"sum({amount})"
    )
    window_spec = "PARTITION BY _range ORDER BY _row ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return partitioned.selectExpr(
        "* EXCEPT (_range, _row)",
        f"{offsets['rows']} + _row AS position",
        f"{offsets['amount']} + coalesce(sum({amount}) OVER ({window_spec}), 0) AS total_before",
    ).withColumn("grand_total", partitioned.selectExpr(f"sum({amount})").scalar())
