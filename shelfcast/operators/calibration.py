"""Prediction intervals calibrated on backtest errors instead of assuming normally distributed errors.

A *score* is an absolute error divided by the standard deviation of the SKU's errors in earlier folds. Scores from the
second-to-last fold determine a multiplier for each scale and horizon week, which is evaluated on the last fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from shelfcast.functions.dates import week_number
from shelfcast.functions.literals import double, exprs, is_in_dates, string
from shelfcast.functions.numbers import percent
from shelfcast.operators.evaluation import aggregate_weekly, with_prediction_intervals
from shelfcast.operators.joins import join_group_totals, union_by_name
from shelfcast.operators.ranking import with_running_total
from shelfcast.settings import BAND_COVERAGE_PCT, BAND_Z

_GROUP_KEYS = ["scale", "week"]
_WEEK_EXPR = f"{week_number('origin', 'forecast_date')} AS week"


def error_scores(backtest: DataFrame) -> DataFrame:
    """Count each ``score`` per origin, scale and week. Errors with no variance in earlier folds are excluded."""
    daily = backtest.selectExpr(
        "origin", "sku", "forecast_date", "actual - forecast AS error"
    )
    weekly = aggregate_weekly(daily, ["error"]).selectExpr(
        "origin", "sku", "week", "error", "'weekly' AS scale"
    )
    errors = union_by_name(
        [
            daily.selectExpr("origin", "sku", _WEEK_EXPR, "error", "'daily' AS scale"),
            weekly,
        ]
    )
    prior_folds_window = "PARTITION BY sku, scale ORDER BY origin RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        errors.selectExpr(
            "*", f"stddev_samp(error) OVER ({prior_folds_window}) AS spread"
        )
        .where("spread >= 1e-6 AND error IS NOT NULL")
        .groupBy(
            *exprs("origin", *_GROUP_KEYS, "round(abs(error) / spread, 6) AS score")
        )
        .agg(*exprs("count(*) AS n"))
    )


def _compute_multipliers(scores: DataFrame) -> DataFrame:
    """Compute each group's exact score quantile from a range-partitioned running total, as group size is unbounded."""
    cumulative = with_running_total(scores, [*_GROUP_KEYS, "score"], "n")
    group_totals = cumulative.groupBy(*_GROUP_KEYS).agg(
        *exprs("min(total_before) AS start", "sum(n) AS calibration_n")
    )
    return (
        join_group_totals(cumulative, group_totals, _GROUP_KEYS)
        .where(
            f"100 * (total_before + n - start) >= {BAND_COVERAGE_PCT} * calibration_n"
        )
        .groupBy(*_GROUP_KEYS, "calibration_n")
        .agg(*exprs("min(score) AS multiplier"))
    )


def band_multipliers(scores: DataFrame, origins: Sequence[date]) -> DataFrame:
    """Fit a 95% multiplier per scale and week on one fold, and report calibrated and nominal coverage on the next."""
    multipliers = _compute_multipliers(
        scores.where(is_in_dates("origin", origins[-2:-1]))
    )
    test_scores = join_group_totals(
        scores.where(is_in_dates("origin", origins[-1:])), multipliers, _GROUP_KEYS
    )

    def coverage_expr(threshold: str) -> str:
        return percent(f"sum(IF(score <= {threshold}, n, 0))", "sum(n)")

    return (
        union_by_name([test_scores.where("multiplier IS NOT NULL"), multipliers])
        .groupBy(*multipliers.columns)
        .agg(
            *exprs(
                "coalesce(sum(n), 0) AS test_n",
                f"{coverage_expr(double(BAND_Z))} AS nominal_coverage_pct",
                f"{coverage_expr('multiplier')} AS calibrated_coverage_pct",
            )
        )
    )


def apply_calibrated_intervals(
    forecast: DataFrame, profile: DataFrame, multipliers: DataFrame, scale: str
) -> DataFrame:
    """Add calibrated intervals to a daily forecast or its weekly totals. Weeks without a multiplier get no interval."""
    df = forecast.selectExpr("origin", "sku", "forecast_date", _WEEK_EXPR, "forecast")
    df = df if scale == "daily" else aggregate_weekly(df, ["forecast"])
    week_multipliers = multipliers.where(f"scale = {string(scale)}").select(
        "week", "multiplier"
    )
    return with_prediction_intervals(
        df.join(week_multipliers, "week", "left"),
        profile,
        f"{scale}_error_std",
        "multiplier",
    )
