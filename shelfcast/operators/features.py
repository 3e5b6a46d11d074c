"""Build the thirteen model features. Each is known before the start of the day it describes, so none leaks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from shelfcast.functions.arrays import array_mean, array_std, array_tail
from shelfcast.functions.literals import date_array, exprs
from shelfcast.operators.ranking import with_position
from shelfcast.settings import LEVEL_HALF_LIFE_DAYS

LAGS = (7, 14, 28)
CALENDAR_FEATURES = ("dow", "month", "doy", "is_weekend")
DEMAND_FEATURES = (
    *(f"lag_{lag}" for lag in LAGS),
    "roll_mean_7",
    "roll_mean_28",
    "roll_std_28",
)
FEATURES = ("sku_code", *CALENDAR_FEATURES, "promo", "price", *DEMAND_FEATURES)
LABEL = "units_sold"

# The panel has one row per SKU and day with no gaps, so a row offset equals a day offset.
_HISTORY_WINDOW = "PARTITION BY sku ORDER BY sale_date"


def _trailing_window(days: int | str) -> str:
    return f"OVER ({_HISTORY_WINDOW} ROWS BETWEEN {days} PRECEDING AND 1 PRECEDING)"


def _weight(days_later: str) -> str:
    """Build the exponential weight of a week in the SKU level, relative to a week ending ``days_later`` days earlier."""
    return f"pow(2, ({days_later}) / {LEVEL_HALF_LIFE_DAYS})"


def calendar_features(date_column: str) -> list[str]:
    """Derive calendar features (Monday = 0) from the date alone, so they are available for any future day."""
    return [
        f"weekday({date_column}) AS dow",
        f"month({date_column}) AS month",
        f"dayofyear({date_column}) AS doy",
        f"int(weekday({date_column}) >= 5) AS is_weekend",
    ]


def build_feature_frame(panel: DataFrame) -> DataFrame:
    """Return the features and label for every panel row with four full weeks of history.

    Here ``sku_code`` is the SKU's *level*: its exponentially weighted mean daily demand over all earlier 7-day windows,
    with a four-week half-life. Trees cannot split well on millions of arbitrary codes. This target encoding tracks
    declining or discontinued SKUs and uses only past data, so one frame serves every forecast origin. Using whole weeks
    keeps it free of day-of-week effects, which matters because it is held constant over the forecast horizon.

    Spark recomputes a sliding window aggregate for every row. Only a one-week window is therefore aggregated, and the
    four-week mean and standard deviation are pooled from four such windows, which is as exact at a fifth of the cost.
    """
    weekly_stats = panel.selectExpr(
        "sku",
        "sale_date",
        "promotion",
        "price",
        LABEL,
        f"row_number() OVER ({_HISTORY_WINDOW}) - 1 AS earlier_days",
        f"avg(units_sold) {_trailing_window(7)} AS mean_0",
        f"var_pop(units_sold) {_trailing_window(7)} AS variance_0",
    )
    cumulative_window = f"OVER ({_HISTORY_WINDOW} ROWS UNBOUNDED PRECEDING)"
    lagged_stats = weekly_stats.selectExpr(
        "*", f"least(earlier_days, 7) * {_weight('earlier_days')} AS weight"
    ).selectExpr(
        "*",
        f"try_divide(sum(mean_0 * weight) {cumulative_window}, sum(weight) {cumulative_window}) AS sku_code",
        *(
            f"lag(units_sold, {lag}) OVER ({_HISTORY_WINDOW}) AS lag_{lag}"
            for lag in LAGS
        ),
        *(
            f"lag({statistic}_0, {7 * week}) OVER ({_HISTORY_WINDOW}) AS {statistic}_{week}"
            for statistic in ("mean", "variance")
            for week in (1, 2, 3)
        ),
    )
    mean_squares_sum = " + ".join(
        f"variance_{week} + pow(mean_{week} - roll_mean_28, 2)" for week in range(4)
    )
    return lagged_stats.where(f"lag_{max(LAGS)} IS NOT NULL").selectExpr(
        "sku",
        "sale_date",
        "sku_code",
        *calendar_features("sale_date"),
        "promotion AS promo",
        "price",
        *(f"lag_{lag}" for lag in LAGS),
        "mean_0 AS roll_mean_7",
        "((mean_0 + mean_1) + (mean_2 + mean_3)) / 4 AS roll_mean_28",
        f"sqrt(({mean_squares_sum}) * 7 / 27) AS roll_std_28",
        LABEL,
    )


def compute_sku_levels(sales: DataFrame, origins: Sequence[date]) -> DataFrame:
    """Compute the ``sku_code`` of ``build_feature_frame`` at each origin, for SKUs with earlier sales.

    This uses grouped aggregates instead of window functions. Once a sale is a week old, its weight only decays. Each
    sale is therefore weighted up to the first origin at which it is that old, and later origins reuse the SKU's total
    from that origin with further decay applied.
    """
    sorted_origins = date_array(sorted(set(origins)))
    # Each day falls in up to seven 7-day windows, whose weights form a geometric series.
    weight_expr = f"{_weight('least(7 - age, 0)')} - {_weight('-age')} AS weight"
    totals = (
        sales.selectExpr(
            "sku",
            "sale_date",
            "units_sold",
            f"posexplode({sorted_origins}) AS (place, weighed_at)",
        )
        .where(
            f"sale_date < weighed_at AND (place = 0 OR datediff(get({sorted_origins}, place - 1), sale_date) < 7)"
        )
        .selectExpr("*", "datediff(weighed_at, sale_date) AS age", weight_expr)
        .groupBy(*exprs("sku", "weighed_at", "age >= 7 AS only_fades"))
        .agg(*exprs("sum(units_sold * weight) AS units", "sum(weight) AS weight"))
    )
    decay = _weight("datediff(weighed_at, origin)")
    return (
        totals.selectExpr("*", f"explode({sorted_origins}) AS origin")
        .where("origin = weighed_at OR only_fades AND origin > weighed_at")
        .groupBy("sku", "origin")
        .agg(
            *exprs(
                f"try_divide(sum(units * {decay}), sum(weight * {decay})) AS sku_code"
            )
        )
    )


def assign_sku_codes(series: DataFrame, master: DataFrame) -> DataFrame:
    """Assign zero-based integer codes, in sorted order, to every SKU with sales or a product master record."""
    all_skus = series.selectExpr("sku", "true AS has_sales").join(
        master.selectExpr("sku", "true AS in_master"), "sku", "full"
    )
    return with_position(all_skus.fillna(False), ["sku"], "position").selectExpr(
        "sku", "position - 1 AS sku_code", "has_sales", "in_master"
    )


def training_frame(panel: DataFrame, codes: DataFrame) -> DataFrame:
    """Build the feature frame with codes from ``assign_sku_codes``, for models that treat the SKU as categorical."""
    encoded = (
        build_feature_frame(panel)
        .drop("sku_code")
        .join(codes.select("sku", "sku_code"), "sku")
    )
    return encoded.selectExpr("sku", "sale_date", *FEATURES, LABEL)


def build_first_step_features(
    state: DataFrame, codes: DataFrame, plan: DataFrame
) -> DataFrame:
    """Build the features for each SKU's first forecast day from its state and a cleaned promotion plan."""
    promotions = plan.selectExpr("sku", "plan_date AS origin", "promo")
    return (
        state.join(codes.select("sku", "sku_code"), "sku")
        .join(promotions, ["sku", "origin"], "left")
        .selectExpr(
            "sku",
            "origin AS forecast_date",
            "sku_code",
            *calendar_features("origin"),
            "coalesce(promo, 0) AS promo",
            "last_price AS price",
            *(f"element_at(recent_units, -{lag}) AS lag_{lag}" for lag in LAGS),
            f"{array_mean(array_tail('recent_units', 7))} AS roll_mean_7",
            f"{array_mean('recent_units')} AS roll_mean_28",
            f"{array_std('recent_units')} AS roll_std_28",
        )
    )
