"""Validate stored results with load-time integrity checks and reconciliations that recompute a run's values.

The reconciliations deliberately share no formulas with the operators that produced the values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfcast.functions import cells
from shelfcast.functions.literals import any_of, double, exprs, case_when, string
from shelfcast.functions.numbers import is_finite, round_down, round_up
from shelfcast.operators import policy
from shelfcast.operators.joins import union_by_name
from shelfcast.operators.proxies import CONFUSION_CELLS, SHORTAGE_PROXY
from shelfcast.settings import (
    BAND_Z,
    BOOSTED_TREES,
    MOVING_AVERAGE,
    SEASONAL_NAIVE,
    SERVICE_LEVEL_Z,
)

# Two values match if their absolute or relative difference is within this tolerance.
TOLERANCE = 1e-6

_WEEK_EXPR = "int(datediff(forecast_date, origin) DIV 7) + 1 AS week"


def count_table_defects(forecasts: DataFrame, skus: DataFrame) -> dict[str, int]:
    """Count each type of defect that blocks serving a forecast table and its SKU table. Duplicate rows are included.

    Each SKU's forecast dates are aggregated into a bitmask before the shuffle. Rows are grouped by date to count
    duplicate keys only if a mask has fewer set bits than rows.
    """
    sku_expr = f"{cells.code('sku')} AS sku"
    step_expr = "datediff(forecast_date, origin)"
    has_key = "origin IS NOT NULL AND sku IS NOT NULL AND forecast_date IS NOT NULL"
    is_invalid = f"forecast IS NULL OR forecast < 0 OR NOT {is_finite('forecast')}"
    daily = forecasts.selectExpr("origin", sku_expr, "forecast_date", "forecast")
    per_bucket = daily.groupBy(
        *exprs("origin", "sku", f"shiftright({step_expr}, 6) AS stretch")
    ).agg(
        *exprs(
            "count(*) AS forecast_rows",
            f"count_if({is_invalid}) AS invalid",
            f"count_if(NOT ({has_key})) AS keyless",
            f"count_if({has_key}) - bit_count(bit_or(IF({has_key}, shiftleft(1L, {step_expr} & 63), 0))) AS surplus",
        )
    )
    sum_exprs = exprs(
        *(
            f"sum({n}) AS {n}"
            for n in ("forecast_rows", "invalid", "keyless", "surplus", "sku_rows")
        )
    )
    per_sku = (
        union_by_name([per_bucket, skus.selectExpr(sku_expr, "1 AS sku_rows")])
        .groupBy("sku")
        .agg(*sum_exprs, expr("max(origin) AS last_origin"))
    )
    per_origin = per_sku.groupBy("last_origin").agg(
        *sum_exprs,
        *exprs(
            "count(IF(sku_rows > 0, sku, NULL)) AS listed",
            "count(IF(sku_rows > 1, sku, NULL)) AS twice",
        ),
    )
    violations = {
        "empty_table": "int(sum(forecast_rows) IS NULL) + int(sum(sku_rows) IS NULL)",
        "missing_forecast_key": "sum(keyless)",
        "duplicate_forecast_key": "sum(surplus)",
        "invalid_forecast": "sum(invalid)",
        "duplicate_sku": "sum(twice)",
        "sku_without_forecast": "sum(listed) - coalesce(max_by(listed, last_origin), 0)",
    }
    count_exprs = (
        f"coalesce({count}, 0) AS {name}" for name, count in violations.items()
    )
    defects = per_origin.selectExpr(*count_exprs).first().asDict()
    if defects["duplicate_forecast_key"]:
        per_key = daily.where(has_key).groupBy("origin", "sku", "forecast_date").count()
        defects["duplicate_forecast_key"] = per_key.where("count > 1").count()
    return defects


def check_stored_tables(forecasts: DataFrame, skus: DataFrame) -> DataFrame:
    """Return the result of ``count_table_defects`` as a report with one row per check."""
    map_entries = ", ".join(
        f"{string(name)}, {count}L"
        for name, count in count_table_defects(forecasts, skus).items()
    )
    return (
        forecasts.sparkSession.range(1, numPartitions=1)
        .selectExpr(f"explode(map({map_entries})) AS (check_name, violations)")
        .selectExpr("*", "violations = 0 AS passed")
    )


def _differs(stored: str, expected: str) -> str:
    scale = f"greatest(1, abs({stored}), abs({expected}))"
    is_close = f"abs(({stored}) - ({expected})) / {scale} <= {double(TOLERANCE)}"
    return f"NOT (({stored}) <=> ({expected}) OR ({is_close}) IS TRUE)"


def _summarize_check(name: str, df: DataFrame, *failure_conditions: str) -> DataFrame:
    return df.selectExpr(
        f"{string(name)} AS check_name",
        "count(*) AS rows_checked",
        f"count_if({any_of(failure_conditions)}) AS mismatches",
    )


def check_sources(stored: DataFrame, current: DataFrame) -> DataFrame:
    current_stats = current.selectExpr(
        "source_table", "row_count AS rows_now", "row_hash_sum AS hash_now"
    )
    joined = stored.join(current_stats, "source_table", "full")
    return _summarize_check(
        "sources", joined, "NOT row_count <=> rows_now", "NOT row_hash_sum <=> hash_now"
    )


def _any_differs(expected: Mapping[str, str]) -> str:
    return any_of(_differs(stored, value) for stored, value in expected.items())


def check_wape(metrics: DataFrame, backtest: DataFrame) -> DataFrame:
    """Reconcile the stored WAPE and other accuracy metrics against the backtest."""
    forecast_cols = {
        BOOSTED_TREES: "model_forecast",
        SEASONAL_NAIVE: "baseline",
        MOVING_AVERAGE: "moving_average",
    }
    stack_args = ", ".join(
        f"{string(method)}, {column} - actual"
        for method, column in forecast_cols.items()
    )
    daily = backtest.selectExpr(
        "origin",
        "sku",
        _WEEK_EXPR,
        "actual",
        f"stack({len(forecast_cols)}, {stack_args}) AS (model, error)",
    )
    weekly = daily.groupBy("model", "origin", "sku", "week").agg(
        *exprs("sum(actual) AS actual", "sum(error) AS error")
    )
    metric_exprs = {
        "n": "count(error)",
        "mae": "avg(abs(error))",
        "rmse": "sqrt(avg(pow(error, 2)))",
        "wape_pct": "100 * try_divide(sum(abs(error)), sum(actual))",
        "bias_pct": "100 * try_divide(sum(error), sum(actual))",
        "mape_pct": "100 * avg(abs(error) / nullif(actual, 0))",
    }
    expected = (
        union_by_name(
            [
                daily.selectExpr("*", "'daily' AS scale"),
                weekly.selectExpr("*", "'weekly' AS scale"),
            ]
        )
        .groupBy("model", "scale")
        .agg(
            *exprs(*(f"{sql} AS expected_{name}" for name, sql in metric_exprs.items()))
        )
    )
    joined = metrics.join(expected, ["model", "scale"], "full").fillna(
        0, ["expected_n"]
    )
    return _summarize_check(
        "wape",
        joined,
        _any_differs({name: f"expected_{name}" for name in metric_exprs}),
    )


def check_fold_cutoff(fit_audits: DataFrame) -> DataFrame:
    """Check for leakage: each fold's training history and fitted rows must be consistent and end before its origin."""
    return _summarize_check(
        "fold_cutoff",
        fit_audits.where("fit_kind = 'fold'"),
        "IF(train_rows = 0, train_max_date IS NULL, train_max_date < origin) IS NOT TRUE",
        "NOT fitted_max_date <=> IF(feature_rows = 0, NULL, train_max_date)",
        "(fitted_rows = feature_rows) IS NOT TRUE",
    )


def _with_spread(df: DataFrame, errors: DataFrame) -> DataFrame:
    return df.join(
        errors.groupBy("sku").agg(expr("stddev_samp(error) AS spread")), "sku", "left"
    )


def _has_invalid_interval() -> str:
    half_width = f"{double(BAND_Z)} * spread"
    lower = f"IF(spread IS NULL, NULL, greatest(forecast - {half_width}, 0))"
    return _any_differs({"lower": lower, "upper": f"forecast + {half_width}"})


def check_weekly_totals(
    forecasts: DataFrame,
    weekly: DataFrame,
    skus: DataFrame,
    backtest: DataFrame,
    horizon_days: int,
) -> DataFrame:
    """Reconcile weekly forecasts with daily totals and the SKU summary, and their intervals with weekly errors."""
    daily_totals = (
        forecasts.where("row_type = 'future'")
        .groupBy(*exprs("sku", _WEEK_EXPR))
        .agg(*exprs("sum(forecast) AS daily_total", "count(*) AS daily_rows"))
    )
    errors = backtest.groupBy(*exprs("sku", "origin", _WEEK_EXPR)).agg(
        expr("sum(actual - forecast) AS error")
    )
    week_mismatch = f"{_differs('forecast', 'daily_total')} OR NOT days <=> daily_rows OR {_has_invalid_interval()}"
    per_sku = (
        _with_spread(weekly.join(daily_totals, ["sku", "week"], "full"), errors)
        .groupBy("sku")
        .agg(
            *exprs(
                f"bool_or({week_mismatch}) AS has_wrong_week",
                "sum(days) AS days",
                "sum(forecast) AS total",
            )
        )
        .join(skus.select("sku", "forecast_56d_units"), "sku", "full")
    )
    total_mismatch = _any_differs(
        {"days": str(horizon_days), "forecast_56d_units": "total"}
    )
    return _summarize_check("weekly_totals", per_sku, "has_wrong_week", total_mismatch)


def check_prediction_intervals(forecasts: DataFrame, backtest: DataFrame) -> DataFrame:
    """Check that each interval contains its forecast and matches the SKU's error spread. Missing intervals fail too."""
    has_interval = "lower IS NOT NULL OR upper IS NOT NULL"
    errors = backtest.selectExpr("sku", "actual - forecast AS error")
    intervals = _with_spread(
        forecasts.where(f"{has_interval} OR row_type = 'future'"), errors
    )
    return _summarize_check(
        "band_order",
        intervals.where(f"{has_interval} OR spread IS NOT NULL"),
        "(lower <= forecast AND forecast <= upper) IS NOT TRUE",
        _has_invalid_interval(),
    )


def _join_sku_summary(
    decisions: DataFrame, skus: DataFrame, exact_col: str, numeric_cols: Sequence[str]
) -> tuple[DataFrame, str]:
    """Join decisions to the SKU summary and return the result with a mismatch predicate.

    Lookups recompute from the summary, so the full outer join also keeps summary rows that report a decision
    for a SKU that has none.
    """
    has_decision = any_of(
        [
            "inventory_available IS NOT FALSE",
            *(f"{name} IS NOT NULL" for name in (exact_col, *numeric_cols)),
        ]
    )
    summary = skus.where(has_decision).selectExpr(
        "sku",
        "inventory_available",
        *(f"{name} AS served_{name}" for name in (exact_col, *numeric_cols)),
    )
    exact_match = f"inventory_available AND {exact_col} = served_{exact_col}"
    mismatch = f"({exact_match}) IS NOT TRUE OR {_any_differs({f'served_{name}': name for name in numeric_cols})}"
    return decisions.join(summary, "sku", "full"), mismatch


def check_decision_inputs(
    decisions: DataFrame,
    skus: DataFrame,
    sales: DataFrame,
    master: DataFrame,
    snapshots: DataFrame,
) -> DataFrame:
    """Reconcile stock, prices and demand standard deviation in the decisions and SKU summary against the sources."""
    weekly_change = "units_sold - lag(units_sold, 7) OVER (PARTITION BY sku, snapshot_date ORDER BY sale_date)"
    demand_std = (
        sales.join(decisions.select("sku", "snapshot_date").distinct(), "sku")
        .where("datediff(snapshot_date, sale_date) BETWEEN 1 AND 63")
        .selectExpr("sku", "snapshot_date", "sale_date", f"{weekly_change} AS change")
        .where("datediff(snapshot_date, sale_date) <= 56")
        .groupBy("sku", "snapshot_date")
        .agg(expr("stddev_samp(change) AS source_demand_std"))
    )
    stock = snapshots.selectExpr(
        "sku",
        "snapshot_date",
        "on_hand AS source_current_stock",
        "on_order AS source_on_order",
        "lead_time_days AS source_lead_time_days",
    )
    prices = master.selectExpr(
        "sku", "cost_price AS source_unit_cost", "selling_price AS source_price"
    )
    joined = (
        decisions.join(stock, ["sku", "snapshot_date"], "left")
        .join(demand_std, ["sku", "snapshot_date"], "left")
        .join(prices, "sku", "left")
    )
    input_cols = (
        "current_stock",
        "on_order",
        "lead_time_days",
        "unit_cost",
        "price",
        "demand_std",
    )
    joined, summary_differs = _join_sku_summary(
        joined, skus, "snapshot_date", input_cols
    )
    return _summarize_check(
        "decision_inputs",
        joined,
        summary_differs,
        *(_differs(name, f"source_{name}") for name in input_cols),
    )


def check_decision_values(
    decisions: DataFrame,
    skus: DataFrame,
    stock_forecasts: DataFrame,
    service_level: float,
) -> DataFrame:
    """Reconcile each derived value from the stock forecast to the order value, including copies in the SKU summary.

    Each value is recomputed from stored upstream values that are themselves checked, so altered values cannot pass
    by being mutually consistent, and floating-point summation error cannot change a rounded result.
    """

    def sum_first_days(days: str) -> str:
        return f"sum(IF(datediff(forecast_date, snapshot_date) < {days}, forecast, 0))"

    demand_totals = (
        stock_forecasts.selectExpr(
            "sku", "origin AS snapshot_date", "forecast_date", "forecast"
        )
        .join(
            decisions.select("sku", "snapshot_date", "lead_time_days"),
            ["sku", "snapshot_date"],
        )
        .groupBy("sku", "snapshot_date")
        .agg(
            *exprs(
                f"{sum_first_days('lead_time_days')} AS lead_total",
                f"{sum_first_days('lead_time_days + 7')} AS review_total",
                f"{sum_first_days('60')} AS cover_total",
                "avg(forecast) AS daily_mean",
            )
        )
    )
    understocked = "reorder_point > current_stock + on_order"
    overstocked = "current_stock > demand_60d"
    flag_conditions = {
        policy.WATCH: f"{understocked} AND {overstocked}",
        policy.REORDER: understocked,
        policy.MARKDOWN: overstocked,
    }
    priority_conditions = (
        f"{understocked} AND current_stock < lead_time_demand",
        understocked,
        overstocked,
        "true",
    )
    expected = {
        "service_level": double(service_level),
        "lead_time_demand": "lead_total",
        "review_demand": "review_total",
        "demand_60d": "cover_total",
        "avg_daily_demand": "daily_mean",
        "safety_stock": round_up(
            f"{double(SERVICE_LEVEL_Z[service_level])} * demand_std * sqrt(lead_time_days)"
        ),
        "reorder_point": round_up("lead_time_demand + safety_stock"),
        "inventory_position": "current_stock + on_order",
        "stockout_gap": "greatest(reorder_point - inventory_position, 0)",
        "excess_units": "greatest(current_stock - demand_60d, 0)",
        "target_replenishment_qty": round_up(
            "greatest(review_demand + safety_stock - inventory_position, 0)"
        ),
        "recommended_order_qty": f"IF({understocked} AND NOT {overstocked}, target_replenishment_qty, 0)",
        "clearance_review_units": f"IF({understocked}, 0, {round_down('excess_units')})",
        "order_value": "recommended_order_qty * unit_cost",
        "excess_inventory_value": "greatest(current_stock - demand_60d, 0) * unit_cost",
        "lead_time_revenue_exposure": "greatest(lead_time_demand - current_stock - on_order, 0) * price",
        "receipt_delay_revenue_exposure": "greatest(lead_time_demand - current_stock, 0) * price",
        "revenue_at_stake": "lead_time_revenue_exposure + greatest(current_stock - demand_60d, 0) * price",
    }
    summary_cols = (
        "lead_time_demand",
        "review_demand",
        "demand_60d",
        "avg_daily_demand",
        "recommended_order_qty",
        "order_value",
    )
    joined = decisions.join(demand_totals, ["sku", "snapshot_date"], "left")
    joined, summary_differs = _join_sku_summary(joined, skus, "flag", summary_cols)
    return _summarize_check(
        "decision_values",
        joined,
        summary_differs,
        _any_differs(expected),
        f"NOT flag <=> {case_when(flag_conditions, policy.HEALTHY)}",
        f"NOT priority <=> {case_when(dict(zip(policy.PRIORITIES, priority_conditions)))}",
    )


def check_proxy_outcomes(outcomes: DataFrame, sales: DataFrame) -> DataFrame:
    join_keys = ["sku", "snapshot_date", "window_days"]
    window_sales = (
        sales.join(outcomes.select(*join_keys).distinct(), "sku")
        .where("datediff(sale_date, snapshot_date) BETWEEN 0 AND window_days - 1")
        .groupBy(*join_keys)
        .agg(expr("sum(units_sold) AS sold"))
    )
    expected_outcome = f"IF(proxy = {string(SHORTAGE_PROXY)}, sold > inventory_position, sold < on_hand)"
    joined = outcomes.join(window_sales, join_keys, "left")
    return _summarize_check(
        "proxy_outcomes",
        joined,
        _differs("observed_units", "sold"),
        f"NOT observed_proxy <=> {expected_outcome}",
    )


def check_proxy_counts(metrics: DataFrame, outcomes: DataFrame) -> DataFrame:
    conditions = {"n": "true", **CONFUSION_CELLS}
    expected_counts = outcomes.groupBy("proxy").agg(
        *exprs(
            *(
                f"count_if({condition}) AS counted_{name}"
                for name, condition in conditions.items()
            )
        )
    )
    joined = metrics.join(expected_counts, "proxy", "full")
    ratios = {
        f"proxy_{name}": f"true_positive / nullif(true_positive + {error_col}, 0)"
        for name, error_col in (
            ("precision", "false_positive"),
            ("recall", "false_negative"),
        )
    }
    count_mismatches = (f"NOT {name} <=> counted_{name}" for name in conditions)
    return _summarize_check(
        "proxy_counts", joined, *count_mismatches, _any_differs(ratios)
    )
