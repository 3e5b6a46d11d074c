"""Data quality checks that flag anomalies in cleaned data. They only report and never drop rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from shelfcast.functions.literals import day, double, exprs
from shelfcast.operators.joins import combine_single_row_frames, union_by_name

# Absolute tolerance for comparing monetary amounts.
MONEY_TOLERANCE = 0.02


def _exceeds_tolerance(difference: str) -> str:
    return f"abs({difference}) > {double(MONEY_TOLERANCE)}"


def find_revenue_mismatches(sales: DataFrame) -> DataFrame:
    """Return sales rows whose revenue differs from units sold times price."""
    return sales.selectExpr(
        "sku",
        "sale_date",
        "units_sold",
        "price",
        "revenue",
        "revenue - units_sold * price AS difference",
    ).where(_exceeds_tolerance("difference"))


def find_inventory_value_mismatches(
    snapshots: DataFrame, master: DataFrame
) -> DataFrame:
    """Return inventory snapshots whose book value differs from units on hand times the current cost price."""
    return (
        snapshots.select("sku", "snapshot_date", "on_hand", "inventory_value")
        .join(master.select("sku", "cost_price"), "sku")
        .selectExpr(
            "sku",
            "snapshot_date",
            "on_hand",
            "cost_price",
            "inventory_value",
            "on_hand * cost_price AS expected_value",
            "inventory_value - expected_value AS difference",
        )
        .where(_exceeds_tolerance("difference"))
    )


def find_negative_margins(master: DataFrame) -> DataFrame:
    """Return products whose cost price exceeds their selling price."""
    return master.where("cost_price > selling_price").selectExpr(
        "sku",
        "category",
        "cost_price",
        "selling_price",
        "cost_price - selling_price AS loss_per_unit",
    )


def find_sales_before_launch(sales: DataFrame, master: DataFrame) -> DataFrame:
    """Summarize, per SKU, the sales dated before its launch date."""
    return (
        sales.select("sku", "sale_date", "units_sold")
        .join(master.select("sku", "launch_date"), "sku")
        .where("sale_date < launch_date")
        .groupBy("sku", "launch_date")
        .agg(
            *exprs(
                "min(sale_date) AS first_sale_date",
                "count(*) AS early_rows",
                "sum(units_sold) AS early_units",
            )
        )
    )


def compute_snapshot_freshness(
    snapshots: DataFrame, end_date: date | None
) -> DataFrame:
    """Return the latest snapshot date across all SKUs and its age on the last sales date. The age may be negative."""
    return snapshots.selectExpr(
        "max(snapshot_date) AS latest_inventory_snapshot",
        f"datediff({day(end_date)}, max(snapshot_date)) AS snapshot_age_days",
    )


def compute_join_coverage(
    series: DataFrame, held_sales: DataFrame, master: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Count all sales rows, those before their SKU's first inventory snapshot, and those before its launch.

    A panel SKU covers a contiguous date range, so its counts are derived from its dates. Only held SKUs are
    counted row by row, which avoids scanning or shuffling most of the sales data.
    """
    date_ranges = union_by_name(
        [
            series.where("in_panel").select("sku", "first_date", "observed_days"),
            held_sales.selectExpr(
                "sku", "sale_date AS first_date", "1L AS observed_days"
            ),
        ]
    )

    def count_rows_before(cutoff_col: str, count_if_null: str) -> str:
        days_before = (
            f"least(greatest(datediff({cutoff_col}, first_date), 0), observed_days)"
        )
        return f"coalesce(sum(IF({cutoff_col} IS NULL, {count_if_null}, {days_before})), 0)"

    first_snapshots = snapshots.groupBy("sku").agg(
        *exprs("min(snapshot_date) AS first_reading")
    )
    return (
        date_ranges.join(master.select("sku", "launch_date"), "sku", "left")
        .join(first_snapshots, "sku", "left")
        .selectExpr(
            "coalesce(sum(observed_days), 0) AS join_rows",
            f"{count_rows_before('first_reading', 'observed_days')} AS snapshot_unmatched_rows",
            f"{count_rows_before('launch_date', '0')} AS sales_before_launch_rows",
        )
    )


def wide_table_quality_aggregates(wide_df: DataFrame) -> dict[str, str]:
    """Return SQL aggregates for the ``data_quality_report`` metrics computed over the analysis-ready table."""
    launch_col = (
        "launch_date_master"
        if "launch_date_master" in wide_df.columns
        else "launch_date"
    )
    return {
        "snapshot_unmatched_rows": "count_if(snapshot_date IS NULL)",
        "revenue_mismatch_rows": f"count_if({_exceeds_tolerance('revenue - units_sold * price')})",
        "sales_before_launch_rows": f"count_if(sale_date < {launch_col})",
    }


def data_quality_report(
    sales: DataFrame,
    series: DataFrame,
    held_sales: DataFrame,
    master: DataFrame,
    snapshots: DataFrame,
    unmatched_inventory: DataFrame,
    end_date: date | None,
) -> DataFrame:
    """Build a single-row audit report of snapshot freshness, join coverage and the count of each anomaly."""
    return combine_single_row_frames(
        compute_join_coverage(series, held_sales, master, snapshots),
        find_revenue_mismatches(sales).selectExpr("count(*) AS revenue_mismatch_rows"),
        compute_snapshot_freshness(snapshots, end_date),
        unmatched_inventory.selectExpr(
            "count(*) AS inventory_unmatched_rows",
            "count(DISTINCT sku) AS inventory_unmatched_skus",
        ),
        series.selectExpr("count_if(NOT in_panel) AS held_skus"),
        find_inventory_value_mismatches(snapshots, master).selectExpr(
            "count(*) AS value_mismatch_rows"
        ),
        find_negative_margins(master).selectExpr("count(*) AS negative_margin_skus"),
    ).select(
        "join_rows",
        "snapshot_unmatched_rows",
        "latest_inventory_snapshot",
        "snapshot_age_days",
        "inventory_unmatched_rows",
        "inventory_unmatched_skus",
        "held_skus",
        "value_mismatch_rows",
        "negative_margin_skus",
        "revenue_mismatch_rows",
        "sales_before_launch_rows",
    )
