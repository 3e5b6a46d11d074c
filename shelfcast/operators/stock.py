"""Build the stock policy inputs from snapshots, sales and a forecast.

A snapshot records start-of-day stock, so its date is the origin of the forecast it is evaluated against. A
decision requires a same-day snapshot: older stock levels cannot be rolled forward without stock movement data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfcast.functions.arrays import array_mean, array_sum, repeat_to_length
from shelfcast.functions.dates import in_trailing_window
from shelfcast.functions.literals import day, date_array, exprs, case_when, is_in_dates
from shelfcast.operators import policy
from shelfcast.operators.history import filter_lookback_sales
from shelfcast.operators.joins import range_join_sales
from shelfcast.operators.series import history_days, filter_panel_rows
from shelfcast.settings import (
    OVERSTOCK_COVER_DAYS,
    RECENT_DAYS,
    REVIEW_PERIOD_DAYS,
    WEEK_DAYS,
)

# Uncertainty is estimated from eight weeks of week-over-week changes. A standard deviation needs at least two changes.
RESIDUAL_DAYS = 56
ERROR_HISTORY_DAYS = RESIDUAL_DAYS + WEEK_DAYS
MIN_SCORING_DAYS = WEEK_DAYS + 2

# Length of each demand window in forecast days, as a SQL expression.
DEMAND_WINDOWS = {
    "lead_time_demand": "lead_time_days",
    "review_demand": f"lead_time_days + {REVIEW_PERIOD_DAYS}",
    "demand_60d": f"{OVERSTOCK_COVER_DAYS}",
}

# Round window totals, because the policy rounds up and floating-point error could add a unit to an order.
_DEMAND_DECIMALS = 6


def required_horizon(lead_time_expr: str) -> str:
    """Return a SQL expression for the horizon, in days, that covers every demand window for a lead time."""
    return f"greatest({OVERSTOCK_COVER_DAYS}, {lead_time_expr} + {REVIEW_PERIOD_DAYS})"


def filter_eligible_snapshots(
    snapshots: DataFrame, series: DataFrame, master: DataFrame, end_date: date | None
) -> DataFrame:
    """Keep snapshots up to the last sales date for panel SKUs in the master, adding prices and history length."""
    return (
        snapshots.where(f"snapshot_date <= {day(end_date)}")
        .selectExpr(
            "sku",
            "snapshot_date",
            "on_hand AS current_stock",
            "on_order",
            "lead_time_days",
        )
        .join(
            master.selectExpr(
                "sku", "cost_price AS unit_cost", "selling_price AS price"
            ),
            "sku",
        )
        .join(series.where("in_panel"), "sku")
        .selectExpr(
            "sku",
            "snapshot_date",
            "current_stock",
            "on_order",
            "lead_time_days",
            "unit_cost",
            "price",
            f"{history_days('snapshot_date')} AS history_days",
        )
    )


def review_horizons(eligible: DataFrame) -> dict[date, int]:
    """Map each eligible snapshot date to its required forecast horizon. Collects at most one row per day."""
    return dict(
        eligible.groupBy("snapshot_date")
        .agg(expr(required_horizon("max(lead_time_days)")))
        .collect()
    )


def latest_snapshot(snapshots: DataFrame, review_date: date | None) -> DataFrame:
    """Return each SKU's latest snapshot on or before the review date, unadjusted, with its age in days."""
    return (
        snapshots.where(f"snapshot_date <= {day(review_date)}")
        .groupBy("sku")
        .agg(
            expr(
                "max(struct(snapshot_date, on_hand, on_order, lead_time_days)) AS latest"
            )
        )
        .selectExpr("sku", f"{day(review_date)} AS review_date", "latest.*")
        .selectExpr(
            "*",
            "datediff(review_date, snapshot_date) AS age_days",
            "age_days = 0 AS is_current",
        )
    )


def with_demand_sigma(sku_origins: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the standard deviation of recent week-over-week demand changes to each ``(sku, origin)`` in the panel.

    These changes are the seasonal-naive residuals. Unlike backtest errors, they were known at the origin.
    The same aggregation collects the ``last_week`` of units sold, which is the next week's seasonal-naive forecast.
    """
    last_week_sql = ", ".join(
        f"max(IF(datediff(origin, sale_date) = {lag}, units_sold, NULL))"
        for lag in range(WEEK_DAYS, 0, -1)
    )
    window_start = f"date_sub(origin, {RESIDUAL_DAYS})"
    window_end = "date_sub(origin, 1)"
    return (
        range_join_sales(
            sku_origins, sales, window_start, window_end, lag_days=WEEK_DAYS
        )
        .selectExpr("*", "units_sold - earlier_units AS change")
        .groupBy(*sku_origins.columns)
        .agg(
            *exprs(
                "count(change) AS residual_days",
                "stddev_samp(change) AS demand_std",
                f"array({last_week_sql}) AS last_week",
            )
        )
    )


def compute_demand_sigma(
    sales: DataFrame, series: DataFrame, origins: Sequence[date]
) -> DataFrame:
    """Compute demand uncertainty for every panel SKU with history at the origins, with or without stock."""
    sku_origins = series.where("in_panel").selectExpr(
        "sku", f"explode({date_array(origins)}) AS origin"
    )
    return with_demand_sigma(
        sku_origins, filter_lookback_sales(sales, origins, ERROR_HISTORY_DAYS)
    ).selectExpr("sku", "origin AS review_date", "residual_days", "demand_std")


def prepare_scorable_snapshots(
    eligible: DataFrame, sales: DataFrame, dates: Sequence[date] | None = None
) -> DataFrame:
    """Keep eligible snapshots with enough history, optionally limited to ``dates``, and add ``demand_std``."""
    snapshots = eligible.where(f"history_days >= {MIN_SCORING_DAYS}").selectExpr(
        "*", "snapshot_date AS origin"
    )
    if dates is not None:
        snapshots = snapshots.where(is_in_dates("snapshot_date", dates))
        sales = filter_lookback_sales(sales, dates, ERROR_HISTORY_DAYS)
    return with_demand_sigma(snapshots, sales)


def with_naive_path(snapshots: DataFrame, horizon_expr: str) -> DataFrame:
    """Add a seasonal-naive forecast ``path`` to scorable snapshots by repeating their ``last_week`` column."""
    return snapshots.selectExpr(
        "*", f"{repeat_to_length('last_week', horizon_expr)} AS path"
    )


def policy_inputs(snapshots: DataFrame) -> DataFrame:
    """Derive the stock policy inputs from scorable snapshots that have a forecast ``path``."""
    demand_exprs = (
        f"round({array_sum(f'slice(path, 1, {days})')}, {_DEMAND_DECIMALS}) AS {name}"
        for name, days in DEMAND_WINDOWS.items()
    )
    return snapshots.selectExpr(
        "sku",
        "snapshot_date",
        "current_stock",
        "on_order",
        "lead_time_days",
        "unit_cost",
        "price",
        "demand_std",
        f"{array_mean('path')} AS avg_daily_demand",
        *demand_exprs,
    )


def compute_demand_windows(forecasts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Sum a daily forecast over each demand window, using the lead time from the snapshot on its origin date.

    Days are counted by row number within each series, regardless of its start date. A series with no such
    snapshot, or too short for its windows, gets a ``blocker`` reason and null totals.
    """
    lead_times = snapshots.selectExpr(
        "snapshot_date AS origin", "sku", "lead_time_days"
    )
    numbered = forecasts.selectExpr(
        "origin",
        "sku",
        "forecast",
        "row_number() OVER (PARTITION BY origin, sku ORDER BY forecast_date) AS step",
    )
    demand_exprs = (
        f"sum(IF(step <= {days}, forecast, 0)) AS {name}"
        for name, days in DEMAND_WINDOWS.items()
    )
    blocker_rules = {
        "missing_snapshot": "lead_time_days IS NULL",
        "forecast_too_short": f"forecast_days < {required_horizon('lead_time_days')}",
    }
    return (
        numbered.join(lead_times, ["origin", "sku"], "left")
        .groupBy("origin", "sku", "lead_time_days")
        .agg(*exprs("count(*) AS forecast_days", *demand_exprs))
        .selectExpr(
            "origin",
            "sku",
            "forecast_days",
            "lead_time_days",
            f"{case_when(blocker_rules)} AS blocker",
            *(
                f"IF(blocker IS NULL, round({name}, {_DEMAND_DECIMALS}), NULL) AS {name}"
                for name in DEMAND_WINDOWS
            ),
        )
    )


def inventory_blockers(
    series: DataFrame, master: DataFrame, eligible: DataFrame, review_date: date | None
) -> DataFrame:
    """Return every known SKU without a stock decision on the review date, with the first matching reason."""
    review_date_sql = day(review_date)
    current_snapshots = eligible.where(f"snapshot_date = {review_date_sql}").select(
        "sku", "snapshot_date"
    )
    blocker_rules = {
        "no_review_date": f"{review_date_sql} IS NULL",
        "held_series": "NOT in_panel",
        "no_error_history": f"{history_days(review_date_sql)} < {MIN_SCORING_DAYS}",
        "missing_snapshot": "snapshot_date IS NULL",
    }
    return (
        series.join(master.select("sku"), "sku", "full")
        .join(current_snapshots, "sku", "left")
        .selectExpr(
            "sku",
            f"{review_date_sql} AS review_date",
            f"{case_when(blocker_rules)} AS reason",
        )
        .where("reason IS NOT NULL")
    )


def replay_stock_decisions(
    eligible: DataFrame, sales: DataFrame, service_level: float
) -> DataFrame:
    """Replay the seasonal-naive stock decision at every scorable snapshot, including the SKU's previous flag."""
    snapshots = with_naive_path(
        prepare_scorable_snapshots(eligible, sales), required_horizon("lead_time_days")
    )
    return policy.apply_policy_at_level(
        policy_inputs(snapshots), service_level
    ).selectExpr(
        "sku",
        "snapshot_date",
        "current_stock",
        "reorder_point",
        "flag",
        "lag(flag) OVER (PARTITION BY sku ORDER BY snapshot_date) AS previous_flag",
        "recommended_order_qty",
        "revenue_at_stake",
    )


def dead_stock(
    sales: DataFrame,
    series: DataFrame,
    master: DataFrame,
    eligible: DataFrame,
    stock_date: date | None,
) -> DataFrame:
    """Return panel SKUs that sold nothing in the four weeks before a date. ``is_dead`` flags those with stock."""
    stock_date_sql = day(stock_date)
    zero_sales_skus = (
        sales.where(
            in_trailing_window(
                "sale_date", f"date_sub({stock_date_sql}, 1)", RECENT_DAYS
            )
        )
        .groupBy("sku")
        .agg(*exprs("count(*) AS observed_days", "sum(units_sold) AS units"))
        .where("units = 0")
    )
    scorable = eligible.where(
        f"snapshot_date = {stock_date_sql} AND history_days >= {MIN_SCORING_DAYS}"
    )
    return (
        filter_panel_rows(zero_sales_skus, series)
        .join(master.select("sku", "category"), "sku", "left")
        .join(scorable.select("sku", "current_stock"), "sku", "left")
        .selectExpr(
            "sku",
            f"{stock_date_sql} AS stock_date",
            "category",
            "observed_days",
            "current_stock",
            "coalesce(current_stock > 0, false) AS is_dead",
        )
    )
