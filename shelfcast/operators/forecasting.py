"""Generate forecasts from per-SKU state.

A forecast starts as a *path*: one array of daily units per SKU and origin, with the row's ``horizon`` as its length.
Paths are compact to store and join, and are exploded to one row per day only when an output table requires it.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfcast.functions.arrays import repeat_to_length
from shelfcast.functions.literals import lookup_count_by_date, date_array, exprs, string
from shelfcast.operators.rollout import Predictor, recursive_path
from shelfcast.settings import (
    BOOSTED_TREES,
    HORIZON_DAYS,
    MIN_HISTORY_DAYS,
    MOVING_AVERAGE,
    SEASONAL_NAIVE,
    WEEK_DAYS,
    check_horizon,
)

# Promotion scenarios, as SQL arrays of the promoted days' zero-based offsets from the origin.
NO_PROMOTIONS = "array()"
EVERY_DAY_PROMOTED = "sequence(0, horizon - 1)"
PLANNED_PROMOTIONS = "planned_steps"

# Each method's forecast column in a daily table, and the SQL expression for its path in a paths table.
METHOD_COLUMNS = {
    BOOSTED_TREES: "forecast",
    SEASONAL_NAIVE: "baseline",
    MOVING_AVERAGE: "moving_average",
}
METHOD_PATHS = {
    BOOSTED_TREES: "path",
    SEASONAL_NAIVE: repeat_to_length("naive_week", "horizon"),
    MOVING_AVERAGE: "array_repeat(moving_average, horizon)",
}

_HAS_SHORT_HISTORY = f"history_days < {MIN_HISTORY_DAYS}"


def with_horizons(state: DataFrame, horizons: Mapping[date, int]) -> DataFrame:
    for days in horizons.values():
        check_horizon(days)
    return state.selectExpr(
        "*", f"{lookup_count_by_date('origin', horizons)} AS horizon"
    )


def with_planned_promotions(
    state: DataFrame, plan: DataFrame, horizons: Mapping[date, int]
) -> DataFrame:
    """Add the ``PLANNED_PROMOTIONS`` column: the days a cleaned plan promotes within each origin's horizon."""
    promo_steps = (
        plan.where("promo = 1")
        .selectExpr("sku", "plan_date", f"explode({date_array(horizons)}) AS origin")
        .selectExpr("sku", "origin", "datediff(plan_date, origin) AS step")
        .where(f"step >= 0 AND step < {lookup_count_by_date('origin', horizons)}")
        .groupBy("sku", "origin")
        .agg(*exprs("collect_list(step) AS steps"))
    )
    return state.join(promo_steps, ["sku", "origin"], "left").selectExpr(
        "* EXCEPT (steps)", f"coalesce(steps, array()) AS {PLANNED_PROMOTIONS}"
    )


def forecast_naive_paths(state: DataFrame) -> DataFrame:
    """Build seasonal-naive paths by repeating each SKU's last week, in place of a model forecast."""
    return state.selectExpr(
        "* EXCEPT (recent_units)",
        f"{_HAS_SHORT_HISTORY} AS low_confidence",
        f"{string(SEASONAL_NAIVE)} AS method",
        f"{METHOD_PATHS[SEASONAL_NAIVE]} AS path",
    )


def forecast_recursive_paths(
    state: DataFrame,
    predictors: Mapping[date, Predictor],
    method: str,
    scenario_days: int = HORIZON_DAYS,
    **scenarios: str,
) -> DataFrame:
    """Forecast ``path`` recursively with each origin's predictor, plus one path of up to ``scenario_days`` per scenario.

    Price and ``sku_code`` are held at their last known values. A SKU with a short history, or whose origin has
    no predictor, is flagged ``low_confidence`` and uses its constant fallback in every scenario. A scenario with
    no promoted days for a SKU reuses the prefix of ``path`` instead of recomputing it.
    """
    flagged = state.selectExpr(
        "*",
        f"{_HAS_SHORT_HISTORY} OR NOT array_contains({date_array(predictors)}, origin) AS low_confidence",
        f"IF(low_confidence, fallback_method, {string(method)}) AS method",
    )
    rollout_columns = {
        "path": recursive_path(
            predictors, "IF(low_confidence, 0, horizon)", NO_PROMOTIONS
        )
    }
    path_exprs = {
        "path": "IF(low_confidence, array_repeat(fallback_units, horizon), path)"
    }
    days = f"least(horizon, {scenario_days})"
    for name, promo_days in scenarios.items():
        promo_steps = f"filter({promo_days}, day -> day < {days})"
        use_base_path = f"low_confidence OR size({promo_steps}) = 0"
        rollout_columns[name] = recursive_path(
            predictors, f"IF({use_base_path}, 0, {days})", promo_steps
        )
        path_exprs[name] = (
            f"IF({use_base_path}, slice({path_exprs['path']}, 1, {days}), {name})"
        )
    final_columns = {name: expr(path_expr) for name, path_expr in path_exprs.items()}
    return (
        flagged.withColumns(rollout_columns)
        .withColumns(final_columns)
        .drop("recent_units")
    )


def explode_daily_forecasts(
    paths: DataFrame, days: int | None = None, **extra_columns: str
) -> DataFrame:
    """Explode paths to one row per origin, SKU and day, with the ``forecast`` and both baselines.

    ``days`` truncates the horizon. ``extra_columns`` maps names to SQL expressions, which may reference ``step``.
    """
    length = "horizon" if days is None else f"least(horizon, {days})"
    return paths.selectExpr(
        "*", f"explode(sequence(0, {length} - 1)) AS step"
    ).selectExpr(
        "origin",
        "sku",
        "date_add(origin, step) AS forecast_date",
        *(f"{expression} AS {name}" for name, expression in extra_columns.items()),
        "path[step] AS forecast",
        f"naive_week[step % {WEEK_DAYS}] AS baseline",
        "moving_average",
        "low_confidence",
        "method",
    )


def compute_promotion_sensitivity(paths: DataFrame, days: int) -> DataFrame:
    """Compare the daily no-promotion forecast with the ``promoted_path`` from the same fitted model."""
    return explode_daily_forecasts(
        paths, days, promoted="promoted_path[step]"
    ).selectExpr(
        "sku",
        "forecast_date",
        "low_confidence",
        "method",
        "forecast AS model_forecast",
        "promoted AS all_promotion_model_forecast",
    )


def compare_promotion_plan(paths: DataFrame) -> DataFrame:
    """Compare the daily no-promotion forecast with the ``planned_path`` from the same fitted model."""
    daily = explode_daily_forecasts(
        paths,
        promo=f"int(array_contains({PLANNED_PROMOTIONS}, step))",
        plan_forecast="planned_path[step]",
    )
    return daily.selectExpr(
        "sku",
        "forecast_date",
        "promo",
        "low_confidence",
        "forecast AS base_forecast",
        "plan_forecast",
    )
