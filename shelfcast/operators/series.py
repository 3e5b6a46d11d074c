"""Profile each SKU's sales history for coverage, gaps and staleness.

A missing day means unknown demand, not zero. Only SKUs with a row for every day from their first sale to the last
day of the extract are forecast: they form the *panel*. The others are *held* until their data is repaired.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from shelfcast.functions.literals import day, exprs

# Spark applies whole-stage codegen to an aggregate only if it has fewer than 100 columns.
_MAX_PIVOT_DAYS = 90


def get_latest_date(df: DataFrame, column: str = "sale_date") -> date | None:
    return df.selectExpr(f"max({column})").first()[0]


def build_series_profile(sales: DataFrame) -> DataFrame:
    """Aggregate clean sales to one row per SKU with its date range, observed day count and totals."""
    return sales.groupBy("sku").agg(
        *exprs(
            "min(sale_date) AS first_date",
            "max(sale_date) AS last_date",
            "count(*) AS observed_days",
            "sum(units_sold) AS total_units",
            "sum(revenue) AS total_revenue",
        )
    )


def with_panel_flag(profile: DataFrame, end_date: date | None) -> DataFrame:
    return profile.selectExpr(
        "*", f"observed_days = datediff({day(end_date)}, first_date) + 1 AS in_panel"
    )


def filter_panel_rows(sales: DataFrame, series: DataFrame) -> DataFrame:
    return sales.join(series.where("in_panel").select("sku"), "sku", "left_semi")


def history_days(origin: str) -> str:
    """Return a SQL expression for a SKU's panel row count before ``origin``, from its profile row, or 0 without one."""
    return f"IF(in_panel, least(greatest(datediff({origin}, first_date), 0), observed_days), 0)"


def collect_ordered_units(day_index: str, days: int) -> str:
    """Return a SQL aggregate that collects a SKU's clean units sold into an array ordered by 0-based ``day_index``.

    ``collect_list`` makes Spark sort and spill all of a task's rows. Pivoting to one column per day avoids the sort.
    """
    if days > _MAX_PIVOT_DAYS:
        return f"sort_array(collect_list(struct({day_index}, units_sold))).units_sold"
    pivot_exprs = ", ".join(
        f"max(IF({day_index} = {index}, units_sold, NULL))" for index in range(days)
    )
    return f"array_compact(array({pivot_exprs}))"


def series_gaps(sales: DataFrame) -> DataFrame:
    """Return each run of missing days in a SKU's history. Each window partition has at most one row per day."""
    previous_date = "lag(sale_date) OVER (PARTITION BY sku ORDER BY sale_date)"
    return (
        sales.selectExpr("sku", "sale_date", f"{previous_date} AS previous_date")
        .selectExpr(
            "sku",
            "date_add(previous_date, 1) AS gap_start",
            "date_sub(sale_date, 1) AS gap_end",
            "datediff(sale_date, previous_date) - 1 AS missing_days",
        )
        .where("missing_days > 0")
    )


def stale_series(series: DataFrame, end_date: date | None) -> DataFrame:
    """Return SKUs whose sales stop before the last day of the extract."""
    return series.where(f"last_date < {day(end_date)}").selectExpr(
        "sku",
        "first_date",
        "last_date",
        "observed_days",
        f"datediff({day(end_date)}, last_date) AS days_behind",
    )
