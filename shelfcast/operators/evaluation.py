"""Evaluate daily forecasts against actual sales, select a method and compute prediction intervals.

These operators accept any table keyed by ``origin``, ``sku`` and ``forecast_date``, regardless of its source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from shelfcast.functions.dates import week_number, week_start
from shelfcast.functions.literals import day, double, exprs, string
from shelfcast.functions.numbers import percent, clip_at_zero
from shelfcast.operators.forecasting import METHOD_COLUMNS
from shelfcast.operators.joins import union_by_name, with_category
from shelfcast.operators.series import collect_ordered_units
from shelfcast.settings import BAND_Z

_WEEK_EXPR = f"{week_number('origin', 'forecast_date')} AS week"

# At this accuracy, the rank error of an approximate quantile is at most 0.1% of the rows.
QUANTILE_ACCURACY = 1000


def with_actuals(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the units sold on each forecast day; a day without a sales row is null, not zero."""
    actuals = sales.selectExpr(
        "sku", "sale_date AS forecast_date", "units_sold AS actual"
    )
    return forecasts.join(actuals, ["sku", "forecast_date"], "left")


def with_actual_paths(
    paths: DataFrame, sales: DataFrame, first_origin: date | None, days: int
) -> DataFrame:
    """Add ``actual_path`` to the forecast paths of panel SKUs, whose origins are spaced ``days`` apart.

    Joining whole paths shuffles one row per SKU and fold instead of one per day. It also keeps a path's days
    contiguous, so partial aggregation reduces later weekly and per-SKU totals before they are shuffled.
    """
    start = day(first_origin)
    actuals = (
        sales.where(f"sale_date >= {start}")
        .selectExpr("*", f"datediff(sale_date, {start}) % {days} AS step")
        .groupBy(*exprs("sku", "date_sub(sale_date, step) AS origin"))
        .agg(expr(f"{collect_ordered_units('step', days)} AS actual_path"))
    )
    return paths.join(actuals, ["sku", "origin"])


def aggregate_weekly(daily: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the measures over 7-day periods counted from each origin, rather than over calendar weeks."""
    count_exprs = ["int(count(actual)) AS actual_days"] if "actual" in measures else []
    return (
        daily.groupBy(*exprs("origin", "sku", _WEEK_EXPR))
        .agg(
            *exprs(
                "int(count(*)) AS days",
                *(f"sum({name}) AS {name}" for name in measures),
                *count_exprs,
            )
        )
        .selectExpr(
            "origin",
            "sku",
            "week",
            f"{week_start('origin', 'week')} AS week_start",
            "date_add(week_start, 6) AS week_end",
            "* EXCEPT (origin, sku, week)",
        )
    )


def _scores(method: str, column: str, scale: str) -> str:
    """Build a SQL struct of one method's accuracy metrics, over rows that have both a forecast and an actual."""
    error = f"({column} - actual)"
    demand = f"sum(IF({column} IS NOT NULL, actual, NULL))"
    return f"""struct(
        {string(method)} AS model,
        {string(scale)} AS scale,
        count({error}) AS n,
        {demand} AS actual_units,
        avg(abs({error})) AS mae,
        sqrt(avg({error} * {error})) AS rmse,
        {percent(f"sum(abs({error}))", demand)} AS wape_pct,
        {percent(f"sum({error})", demand)} AS bias_pct,
        100D * avg(try_divide(abs({error}), actual)) AS mape_pct)"""


def compute_forecast_metrics(
    daily: DataFrame, methods: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute daily and weekly accuracy metrics for each method's forecast column, overall or per group.

    Without grouping, the result has a row for every method and scale even if the input is empty.
    """
    frames_by_scale = {
        "daily": daily,
        "weekly": aggregate_weekly(daily, ["actual", *methods.values()]),
    }
    metric_frames = []
    for scale, df in frames_by_scale.items():
        metric_structs = ", ".join(
            _scores(method, column, scale) for method, column in methods.items()
        )
        metric_frames.append(
            df.groupBy(*by).agg(expr(f"array({metric_structs}) AS scores"))
        )
    return union_by_name(metric_frames).selectExpr(*by, "inline(scores)")


def select_best_method(metrics: DataFrame) -> str:
    """Return the method with the lowest overall weekly WAPE. Nulls sort last, and ties are broken by name."""
    weekly = metrics.where("scale = 'weekly'")
    return weekly.orderBy(asc_nulls_last("wape_pct"), "model").first()["model"]


def with_selected_method(daily: DataFrame, method: str) -> DataFrame:
    """Set ``forecast`` to the given method's values, keeping the model's output as ``model_forecast``."""
    return daily.selectExpr(
        "* EXCEPT (forecast)",
        "forecast AS model_forecast",
        f"{METHOD_COLUMNS[method]} AS forecast",
    )


def compute_sku_error_profile(backtest: DataFrame) -> DataFrame:
    """Compute each SKU's WAPE and the standard deviation of its daily and weekly errors across all folds."""
    errors = backtest.selectExpr(
        "origin", "sku", "forecast_date", "actual", "actual - forecast AS error"
    )
    daily = errors.groupBy("sku").agg(
        *exprs(
            "count(error) AS backtest_days",
            "stddev_samp(error) AS daily_error_std",
            f"{percent('sum(abs(error))', 'sum(actual)')} AS wape_pct",
        )
    )
    weekly = (
        aggregate_weekly(errors, ["error"])
        .groupBy("sku")
        .agg(expr("stddev_samp(error) AS weekly_error_std"))
    )
    return daily.join(weekly, "sku").select(
        "sku", "backtest_days", "daily_error_std", "weekly_error_std", "wape_pct"
    )


def _with_spread(df: DataFrame, profile: DataFrame, std_column: str) -> DataFrame:
    joined = df.join(
        profile.selectExpr("sku", f"{std_column} AS _spread"), "sku", "left"
    )
    return joined.selectExpr(*df.columns, "_spread")


def _with_interval_bounds(
    forecasts: DataFrame, multiplier: str = double(BAND_Z)
) -> DataFrame:
    return forecasts.selectExpr(
        "* EXCEPT (_spread)",
        f"{clip_at_zero(f'forecast - {multiplier} * _spread')} AS lower",
        f"forecast + {multiplier} * _spread AS upper",
    )


def with_prediction_intervals(
    forecasts: DataFrame,
    profile: DataFrame,
    std_column: str,
    multiplier: str = double(BAND_Z),
) -> DataFrame:
    """Add prediction intervals (nominal 95% by default) from the profile's ``std_column``; null without a backtest."""
    return _with_interval_bounds(
        _with_spread(forecasts, profile, std_column), multiplier
    )


def build_forecast_timeline(
    backtest: DataFrame,
    future: DataFrame,
    profile: DataFrame,
    explode_days: Callable[[DataFrame, Sequence[str]], DataFrame] = lambda df, _: df,
    repartition: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Combine each SKU's backtest days (without prediction intervals) and future days (with intervals).

    Both inputs may be paths, which stay unexploded through the join, ``repartition`` and sort. ``explode_days`` then
    expands them to one row per day, keeping the columns passed to it.

    Each partition is sorted by SKU so that lookups on the stored table can skip the pages of other SKUs.
    """
    combined = union_by_name(
        [
            backtest.selectExpr("*", "'backtest' AS row_type"),
            _with_spread(future, profile, "daily_error_std").selectExpr(
                "*", "'future' AS row_type"
            ),
        ]
    )
    daily = explode_days(
        repartition(combined).sortWithinPartitions("row_type", "sku"),
        ["row_type", "_spread"],
    )
    return _with_interval_bounds(daily).selectExpr(
        "sku",
        "forecast_date",
        "row_type",
        "origin",
        "actual",
        "baseline",
        "moving_average",
        "low_confidence",
        "model_forecast",
        "forecast",
        "lower",
        "upper",
    )


def weekly_forecasts(future: DataFrame, profile: DataFrame) -> DataFrame:
    """Return weekly forecast totals with prediction intervals based on weekly errors.

    Daily errors partly cancel out, so daily intervals cannot be summed.
    """
    weekly = aggregate_weekly(future, ["forecast", "baseline", "moving_average"])
    return with_prediction_intervals(weekly, profile, "weekly_error_std")


def compute_interval_coverage(
    calibration: DataFrame, holdout: DataFrame, master: DataFrame
) -> DataFrame:
    """Compute per-category coverage on later ``holdout`` rows of intervals estimated from ``calibration`` rows."""
    error_std = calibration.groupBy("sku").agg(
        expr("stddev_samp(actual - forecast) AS spread")
    )
    per_sku = (
        with_prediction_intervals(holdout, error_std, "spread")
        .where("upper IS NOT NULL")
        .groupBy("sku")
        .agg(
            *exprs(
                "count(*) AS days",
                "count_if(actual < lower) AS below",
                "count_if(actual > upper) AS above",
            )
        )
    )
    return (
        with_category(per_sku, master)
        .groupBy("category")
        .agg(
            *exprs(
                "sum(days) AS sku_days",
                "sum(below) AS below_band",
                "sum(above) AS above_band",
            )
        )
        .selectExpr(
            "*",
            f"{percent('sku_days - below_band - above_band', 'sku_days')} AS coverage_pct",
        )
    )


def compute_error_quantiles(backtest: DataFrame) -> DataFrame:
    """Estimate the median and empirical 95% range of daily errors per forecast week, using mergeable sketches."""
    quantiles_expr = f"approx_percentile(actual - forecast, array(0.025, 0.5, 0.975), {QUANTILE_ACCURACY})"
    return (
        backtest.groupBy(expr(_WEEK_EXPR))
        .agg(*exprs("count(actual - forecast) AS n", f"{quantiles_expr} AS levels"))
        .selectExpr(
            "week",
            "n",
            "levels[0] AS error_low",
            "levels[1] AS error_median",
            "levels[2] AS error_high",
        )
    )


def evaluate_external_forecasts(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute daily and weekly accuracy per origin for external forecasts, on days that have sales rows."""
    matched = with_actuals(forecasts.where("forecast_date >= origin"), sales).where(
        "actual IS NOT NULL"
    )
    return compute_forecast_metrics(
        matched, {"issued": "forecast"}, by=["origin"]
    ).drop("model", "actual_units")
