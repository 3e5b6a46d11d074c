"""Lookups and dashboard queries over the tables of a published run. None of them recomputes forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from shelfcast.functions import cells
from shelfcast.functions.dates import week_number
from shelfcast.functions.literals import double, exprs, case_when, string
from shelfcast.operators import policy
from shelfcast.operators.joins import join_group_totals, union_by_name
from shelfcast.operators.ranking import with_position
from shelfcast.settings import DEFAULT_SERVICE_LEVEL

ACCEPTED = "accepted"
UNAVAILABLE = "Unavailable"
ALL_CATEGORIES = "All categories"

ACTION_COLUMNS = (
    "priority",
    "flag",
    "recommended_order_qty",
    "clearance_review_units",
    *policy.EXPOSURES,
    "action",
)

RECOMMENDATION_COLUMNS = (
    "snapshot_date",
    "current_stock",
    "on_order",
    "lead_time_days",
    "unit_cost",
    "price",
    "demand_std",
    "avg_daily_demand",
    "lead_time_demand",
    "review_demand",
    "demand_60d",
    "inventory_position",
    "safety_stock",
    "reorder_point",
    "days_of_cover",
    "stockout_gap",
    "immediate_shortfall_units",
    "excess_units",
    "incoming_excess_units",
    "receipt_timing_warning",
    "flag",
    "stockout_axis",
    "overstock_axis",
    "target_replenishment_qty",
    "recommended_order_qty",
    "clearance_review_units",
    *policy.EXPOSURES,
    "revenue_at_stake",
    "priority",
    "action",
)

_SERVICE_LEVEL_EXPR = (
    f"coalesce(service_level, {double(DEFAULT_SERVICE_LEVEL)}) AS service_level"
)

# Maps each filterable SKU column to the expression that normalises the view's filter value.
_VIEW_FILTERS = {
    "category": cells.label("category"),
    "sku": cells.code("sku"),
    "abc_class": cells.label("abc_class"),
    "flag": cells.label("risk_flag"),
}


def requested_skus(requests: DataFrame) -> DataFrame:
    """Explode requests to one row per SKU and deduplicate retries. A null ``sku`` marks an empty list or entry."""
    exploded = requests.selectExpr(
        "request_id", _SERVICE_LEVEL_EXPR, "explode_outer(skus) AS entry"
    )
    return exploded.selectExpr(
        "request_id", "service_level", f"{cells.code('entry')} AS sku"
    ).distinct()


def validate_requests(request_skus: DataFrame, known_skus: DataFrame) -> DataFrame:
    """Return one ``verdict`` per request: the first validation rule it fails, or 'accepted'."""
    rejection_rules = {
        "bad_list": "bool_or(sku IS NULL)",
        "unsupported_level": f"NOT bool_and({policy.is_supported_level('service_level')})",
        "unknown_sku": "count(sku) > count(known)",
    }
    return (
        request_skus.join(known_skus.selectExpr("sku", "true AS known"), "sku", "left")
        .groupBy("request_id")
        .agg(
            *exprs(
                f"{case_when(rejection_rules, ACCEPTED)} AS verdict",
                "count(sku) AS requested_skus",
                "count(sku) - count(known) AS unknown_skus",
            )
        )
    )


def select_future_forecasts(forecasts: DataFrame) -> DataFrame:
    return forecasts.where("row_type = 'future'").select(
        "sku", "forecast_date", "forecast", "lower", "upper"
    )


def recommend_skus(request_skus: DataFrame, sku_inputs: DataFrame) -> DataFrame:
    """Return stock decisions for requested SKUs with inventory, at the request's service level and ranked per request.

    The policy is applied after the only join, so Spark can split partitions skewed by a frequently requested SKU.
    Each window partition is bounded: it holds the SKUs of one request, which arrived as a single row.
    """
    scored = sku_inputs.where("inventory_available").select(
        *policy.POLICY_INPUTS, "snapshot_date"
    )
    rank = (
        row_number()
        .over(Window.partitionBy("request_id").orderBy(*policy.urgency_sort_order()))
        .cast("long")
    )
    return policy.apply_policy(request_skus.join(scored, "sku")).select(
        "request_id",
        "sku",
        "service_level",
        rank.alias("action_rank"),
        *RECOMMENDATION_COLUMNS,
    )


def score_skus(
    request_skus: DataFrame, sku_inputs: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Return each requested SKU's future forecasts, with its stock risk recomputed at the request's service level.

    Risk is computed once per SKU and service level. Daily forecasts are joined last, so they are shuffled only once.
    The two joins that a hot SKU can skew each have their own shuffle, so Spark can split the skewed partitions.
    """
    risk_keys = ["sku", "service_level"]
    inputs = sku_inputs.selectExpr(
        *policy.POLICY_INPUTS, "inventory_available AS risk_available"
    )
    future = select_future_forecasts(forecasts)
    risks = policy.apply_policy(
        request_skus.select(*risk_keys).distinct().join(inputs, "sku")
    )
    return (
        request_skus.join(risks, risk_keys)
        .join(future, "sku")
        .selectExpr(
            "request_id",
            *future.columns,
            "service_level",
            "risk_available",
            "safety_stock",
            "flag",
            "priority",
            "recommended_order_qty",
        )
    )


def build_sku_drilldown(
    skus: DataFrame, forecasts: DataFrame, weekly_forecasts: DataFrame
) -> DataFrame:
    """Return the daily timeline of the given SKUs, adding the weekly forecast and its interval to future rows.

    Most rows are backtest days, which have no weekly forecast and therefore bypass that join.
    """
    weekly = weekly_forecasts.selectExpr(
        "sku",
        "origin",
        "week",
        "forecast AS week_forecast",
        "lower AS week_lower",
        "upper AS week_upper",
    )
    daily = forecasts.join(skus.select("sku").distinct(), "sku", "left_semi")
    future = (
        daily.where("row_type = 'future'")
        .selectExpr("*", f"{week_number('origin', 'forecast_date')} AS week")
        .join(weekly, ["sku", "origin", "week"], "left")
    )
    return union_by_name(
        [future, daily.where("row_type IS DISTINCT FROM 'future'")]
    ).selectExpr(
        "sku",
        "forecast_date",
        "row_type",
        "origin",
        "actual",
        "forecast",
        "lower",
        "upper",
        "week_forecast",
        "week_lower",
        "week_upper",
    )


def compute_risk_coverage(request_skus: DataFrame, sku_inputs: DataFrame) -> DataFrame:
    """Count each request's SKUs that have a stock risk score, and list the rest by descending revenue."""
    unscored_expr = "IF(inventory_available, NULL, struct(-hist_revenue AS place, sku))"
    return (
        request_skus.join(sku_inputs, "sku")
        .groupBy("request_id")
        .agg(
            *exprs(
                "count_if(inventory_available) AS scored_skus",
                f"sort_array(collect_list({unscored_expr})).sku AS unavailable_risk_skus",
            )
        )
    )


def filter_choices(sku_inputs: DataFrame) -> DataFrame:
    """Return the numbered category and SKU filter options for views. Category 0 contains all SKUs."""
    skus = sku_inputs.select("sku", "category")
    categories = with_position(
        skus.select("category").dropna().distinct(), ["category"], "category_no"
    )
    option_dfs = [
        skus.selectExpr(
            "sku", f"{string(ALL_CATEGORIES)} AS category", "0L AS category_no"
        ),
        join_group_totals(skus.dropna(), categories, ["category"]),
    ]
    numbered = with_position(
        union_by_name(option_dfs), ["sku"], "sku_no", within=["category_no"]
    )
    return numbered.select("category_no", "category", "sku_no", "sku")


def filter_valid_views(views: DataFrame) -> DataFrame:
    """Keep saved views with a supported service level. ``filters`` holds normalised values; null is a wildcard."""
    filters_expr = f"array({', '.join(_VIEW_FILTERS.values())}) AS filters"
    return views.selectExpr("view_id", _SERVICE_LEVEL_EXPR, filters_expr).where(
        policy.is_supported_level("service_level")
    )


def compute_view_decisions(views: DataFrame, sku_inputs: DataFrame) -> DataFrame:
    """Return the SKUs matching each valid view, with the full stock decision at the view's service level.

    To avoid a cross join of SKUs and views, each SKU is exploded into one join key per combination of service
    level and active filters in use (64 at most), and then equi-joined to the views.
    """
    filter_masks = views.selectExpr(
        "service_level", "transform(filters, value -> value IS NOT NULL)"
    ).distinct()
    keys_by_level: dict[float, list[str]] = {DEFAULT_SERVICE_LEVEL: []}
    for level, mask in sorted(filter_masks.collect()):
        key_parts = (
            name if is_active else "string(NULL)"
            for name, is_active in zip(_VIEW_FILTERS, mask)
        )
        keys_by_level.setdefault(level, []).append(f"array({', '.join(key_parts)})")
    when_clauses = " ".join(
        f"WHEN {double(level)} THEN array({', '.join(keys)})"
        for level, keys in keys_by_level.items()
    )

    inputs = sku_inputs.selectExpr(
        *policy.POLICY_INPUTS, "category", "abc_class", "forecast_56d_units"
    )
    return (
        policy.apply_policy(policy.explode_service_levels(inputs, keys_by_level))
        .fillna(UNAVAILABLE, subset=["flag"])
        .selectExpr(
            "*",
            f"explode(array_distinct(CASE service_level {when_clauses} END)) AS filters",
        )
        .join(views, ["service_level", "filters"])
        .drop("filters")
    )


def planning_view(decisions: DataFrame) -> DataFrame:
    return decisions.select(
        "view_id", "sku", "category", "abc_class", "flag", "forecast_56d_units"
    )


def planning_kpis(views: DataFrame, decisions: DataFrame) -> DataFrame:
    """Compute the four KPIs of each valid view. A view with no matching SKUs gets zeros."""
    return (
        union_by_name([planning_view(decisions), views.select("view_id")])
        .groupBy("view_id")
        .agg(
            *exprs(
                "count(sku) AS products",
                "coalesce(sum(forecast_56d_units), 0) AS forecast_units",
                f"count_if(flag = {string(policy.REORDER)}) AS reorder_skus",
                f"count_if(flag = {string(policy.MARKDOWN)}) AS clearance_skus",
            )
        )
    )


def _filter_scored(decisions: DataFrame) -> DataFrame:
    return decisions.where("current_stock IS NOT NULL")


def action_list(decisions: DataFrame) -> DataFrame:
    """Rank the scored SKUs within each view, most urgent first."""
    actions = _filter_scored(decisions).selectExpr(
        "view_id", "sku", "revenue_at_stake", *ACTION_COLUMNS
    )
    ranked = policy.with_action_rank(actions, within=["view_id"])
    return ranked.selectExpr("view_id", "sku", "action_rank", *ACTION_COLUMNS)


def stock_positions(decisions: DataFrame) -> DataFrame:
    """Return each view's scored SKUs with their stock metrics, flag and decision grid coordinates."""
    return _filter_scored(decisions).selectExpr(
        "view_id",
        "sku",
        "current_stock",
        "on_order",
        "lead_time_days",
        "safety_stock",
        "reorder_point",
        "days_of_cover",
        "stockout_axis",
        "overstock_axis",
        "flag",
    )
