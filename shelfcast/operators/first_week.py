"""Measure first-week forecast accuracy, the earliest indicator of drift in a model that is not retrained."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from shelfcast.functions.arrays import array_sum
from shelfcast.functions.literals import day, date_array, exprs
from shelfcast.functions.numbers import percent
from shelfcast.settings import WEEK_DAYS

SUMMARY_SCHEMA = """
    origin DATE, sku STRING, in_training BOOLEAN, low_confidence BOOLEAN, method STRING,
    forecast_56d_units DOUBLE, week_forecast DOUBLE, week_baseline DOUBLE, week_actual DOUBLE"""


def with_first_week_totals(
    paths: DataFrame, sales: DataFrame, origins: Sequence[date]
) -> DataFrame:
    """Add first-week forecast, baseline and actual totals. The actual is null unless every day has a sales row."""
    actuals = (
        sales.where(f"sale_date >= {day(min(origins, default=None))}")
        .selectExpr(
            "sku",
            "sale_date",
            "units_sold",
            f"explode({date_array(origins)}) AS origin",
        )
        .where(f"datediff(sale_date, origin) BETWEEN 0 AND {WEEK_DAYS - 1}")
        .groupBy("sku", "origin")
        .agg(
            *exprs(f"IF(count(*) = {WEEK_DAYS}, sum(units_sold), NULL) AS week_actual")
        )
    )
    return paths.join(actuals, ["sku", "origin"], "left").selectExpr(
        "*",
        f"{array_sum(f'slice(path, 1, {WEEK_DAYS})')} AS week_forecast",
        f"{array_sum('naive_week')} AS week_baseline",
    )


def sku_summary(paths: DataFrame) -> DataFrame:
    """Return one summary row per origin and SKU. ``paths`` must include the first-week totals and ``in_training``."""
    return paths.selectExpr(
        "origin",
        "sku",
        "in_training",
        "low_confidence",
        "method",
        f"{array_sum('path')} AS forecast_56d_units",
        "week_forecast",
        "week_baseline",
        "week_actual",
    )


def compute_accuracy(paths: DataFrame) -> DataFrame:
    """Compute forecast and baseline WAPE and bias per origin, over SKUs with a complete first week of actuals."""
    metric_exprs = (
        f"{percent(f'sum({error})', 'sum(week_actual)')} AS {method}_{name}_pct"
        for method in ("forecast", "baseline")
        for name, error in (
            ("wape", f"abs(week_{method} - week_actual)"),
            ("bias", f"week_{method} - week_actual"),
        )
    )
    return paths.groupBy("origin").agg(
        *exprs("count(week_actual) AS skus", *metric_exprs)
    )
