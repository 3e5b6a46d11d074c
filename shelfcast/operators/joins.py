"""Joins between the cleaned extracts, including the as-of and date-range joins that Spark lacks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from shelfcast.functions.literals import exprs, identifier, string
from shelfcast.settings import NO_CATEGORY
from shelfcast.sources.specs import CALENDAR, MASTER

_BLOCK_DAYS = 64
_SALT_BUCKETS = 16


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_row_frames(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each, with distinct column names, into exactly one row."""
    unioned = union_by_name(dfs)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))


def join_group_totals(
    df: DataFrame, totals: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join rows to their group totals, salting the join key to handle skew.

    Spark cannot split a skewed join whose other side comes directly from an aggregation on the same key. Replicating
    the totals across salt buckets distributes a hot key and lets Spark split it further.
    """
    salted_df = df.selectExpr("*", f"spark_partition_id() % {_SALT_BUCKETS} AS _salt")
    salted_totals = totals.selectExpr(
        "*", f"explode(sequence(0, {_SALT_BUCKETS - 1})) AS _salt"
    )
    return salted_df.join(salted_totals, [*join_keys, "_salt"], "left").drop("_salt")


def range_join_sales(
    windows: DataFrame,
    sales: DataFrame,
    start_date: str,
    end_date: str,
    lag_days: int = 0,
) -> DataFrame:
    """Join each window row to its SKU's units sold from ``start_date`` to ``end_date``, inclusive.

    Dates are bucketed into fixed-size blocks for an equi-join. Each sale is compared only with nearby windows,
    so the cost stays linear even with a window for every day of a long history.

    With ``lag_days``, also add ``earlier_units``, the units sold that many days earlier. This assumes a series without
    gaps. The preceding days are replicated into each block, so the lag and the join share one shuffle and one sort.
    """

    def block_id(date_expr: str) -> str:
        return f"floor(unix_date({date_expr}) / {_BLOCK_DAYS})"

    window_blocks = windows.selectExpr(
        "*",
        f"explode(sequence({block_id(start_date)}, {block_id(end_date)})) AS _block",
    )
    sale_blocks = sales.selectExpr(
        "sku", "sale_date", "units_sold", f"{block_id('sale_date')} AS _block"
    )
    if lag_days:
        blocks_expr = f"explode(sequence(_block, {block_id(f'date_add(sale_date, {lag_days})')})) AS _block"
        lag_expr = f"lag(units_sold, {lag_days}) OVER (PARTITION BY sku, _block ORDER BY sale_date) AS earlier_units"
        replicated_sales = sale_blocks.selectExpr("* EXCEPT (_block)", blocks_expr)
        sale_blocks = replicated_sales.selectExpr("*", lag_expr).where(
            f"_block <= {block_id('sale_date')}"
        )
    return (
        window_blocks.join(sale_blocks, ["sku", "_block"])
        .where(f"sale_date BETWEEN {start_date} AND {end_date}")
        .drop("_block")
    )


def with_category(df: DataFrame, master: DataFrame) -> DataFrame:
    """Add each SKU's category, using a placeholder for SKUs missing from the product master."""
    joined = df.join(master.select("sku", "category"), "sku", "left")
    return joined.fillna(NO_CATEGORY, subset=["category"])


def _suffix_duplicate_columns(
    right: DataFrame, left: DataFrame, join_key: str, suffix: str
) -> DataFrame:
    duplicate_columns = set(right.columns) & set(left.columns) - {join_key}
    return right.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in duplicate_columns}
    )


def enrich_sales(sales: DataFrame, master: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add product and calendar columns to every sales row; they are null where there is no match."""
    with_product = sales.join(
        _suffix_duplicate_columns(master, sales, "sku", "master"), "sku", "left"
    )
    date_dim = _suffix_duplicate_columns(calendar, with_product, "cal_date", "calendar")
    return with_product.join(
        date_dim.withColumnRenamed("cal_date", "sale_date"), "sale_date", "left"
    )


def asof_join_inventory(
    sales: DataFrame, snapshots: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Join each sales row to its SKU's latest snapshot on or before the sale date, regardless of the snapshot's age.

    Both tables are unioned into one timeline per SKU, with at most two rows per day. Each snapshot is forward-filled
    as a single struct, so its nulls are never filled from an older snapshot. If given, ``num_partitions`` sets the
    parallelism of the sort.
    """
    inventory = _suffix_duplicate_columns(snapshots, sales, "sku", "inventory")
    snapshot_fields = ", ".join(
        identifier(name) for name in inventory.columns if name != "sku"
    )
    snapshot_rows = inventory.selectExpr(
        "sku", "snapshot_date AS sale_date", f"struct({snapshot_fields}) AS _reading"
    )
    timeline = union_by_name([sales, snapshot_rows]).selectExpr(
        "*", "_reading IS NULL AS _is_sale"
    )
    if num_partitions:
        timeline = timeline.repartition(num_partitions, "sku")
    window_spec = (
        "PARTITION BY sku ORDER BY sale_date, _is_sale ROWS UNBOUNDED PRECEDING"
    )
    return (
        timeline.selectExpr(
            "*", f"last(_reading, true) OVER ({window_spec}) AS _latest"
        )
        .where("_is_sale")
        .selectExpr(*map(identifier, sales.columns), "_latest.*")
    )


def analysis_ready(
    sales: DataFrame,
    master: DataFrame,
    calendar: DataFrame,
    snapshots: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return exactly one denormalized row per sales row: sale, product, calendar and latest inventory columns."""
    enriched = enrich_sales(sales, master, calendar)
    inventory = _suffix_duplicate_columns(snapshots, enriched, "sku", "inventory")
    # Run the as-of join first, so its shuffle happens while the rows are still narrow.
    denormalized = enrich_sales(
        asof_join_inventory(sales, inventory, num_partitions), master, calendar
    )
    column_order = dict.fromkeys(
        [*sales.columns, *enriched.columns, *inventory.columns]
    )
    return denormalized.selectExpr(*map(identifier, column_order))


def _find_orphan_keys(
    totals: DataFrame, dimension: DataFrame, spec: TableSpec
) -> DataFrame:
    [key] = spec.key
    return totals.join(dimension.select(key), key, "left_anti").selectExpr(
        f"{string(spec.name)} AS missing_from",
        f"string({key}) AS key_value",
        "sales_rows",
        "units",
    )


def orphan_keys(
    sales: DataFrame, series: DataFrame, master: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return sales SKUs missing from the master and dates missing from the calendar, with row and unit totals."""
    sku_totals = series.selectExpr(
        "sku", "observed_days AS sales_rows", "total_units AS units"
    )
    date_totals = sales.groupBy(*exprs("sale_date AS cal_date")).agg(
        *exprs("count(*) AS sales_rows", "sum(units_sold) AS units")
    )
    return union_by_name(
        [
            _find_orphan_keys(sku_totals, master, MASTER),
            _find_orphan_keys(date_totals, calendar, CALENDAR),
        ]
    )


def unmatched_inventory(snapshots: DataFrame, master: DataFrame) -> DataFrame:
    """Return inventory snapshots for SKUs without a product record. Their cost and demand must not be imputed."""
    return snapshots.join(master.select("sku"), "sku", "left_anti")
