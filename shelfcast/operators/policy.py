"""Inventory policy: derive each SKU's recommended action and financial exposure from its stock and expected demand.

Every step is a projection. Rows with unknown inputs get a null decision and are never treated as having zero stock.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from shelfcast.functions.literals import (
    double,
    exprs,
    case_when,
    identifier,
    string,
    string_array,
)
from shelfcast.functions.numbers import clip_at_zero, round_down, round_up
from shelfcast.operators import cleaning, quarantine
from shelfcast.operators.joins import join_group_totals, union_by_name
from shelfcast.operators.ranking import with_position
from shelfcast.settings import (
    DEFAULT_SERVICE_LEVEL,
    SERVICE_LEVEL_Z,
    check_service_level,
)
from shelfcast.sources.specs import POLICY_SHEET

POLICY_INPUTS = tuple(field.name for field in POLICY_SHEET.fields)

# Output labels for risk flags and priorities. Priorities are ordered from most to least urgent.
WATCH = "Watch / volatile"
REORDER = "Reorder now"
MARKDOWN = "Markdown / clear"
HEALTHY = "Healthy"
PRIORITIES = ("Critical", "High", "Medium", "Low")

# Message templates for recommended actions.
WATCH_ACTION = "Watch / volatile: verify receipts and demand before buying or clearing"
ORDER_ACTION = "Order %.0f units now; verify receipt timing"
EXPEDITE_ACTION = "Expedite / verify existing on-order stock; no additional order"
MARKDOWN_ACTION = "Review %.0f units for markdown / clearance; pause ordering"
HEALTHY_ACTION = "No action; monitor weekly"
TIMING_WARNING = "; verify / expedite on-order receipt timing"

# These amounts overlap, so each is aggregated separately and they must never be added together.
EXPOSURES = (
    "order_value",
    "excess_inventory_value",
    "lead_time_revenue_exposure",
    "receipt_delay_revenue_exposure",
)

DUPLICATE_SKU = "duplicate_sku"


def find_policy_input_violations(sheet: DataFrame) -> DataFrame:
    """Return the rows of a manually maintained policy sheet that are invalid or have a duplicate SKU."""
    parsed = quarantine.with_raw_cells(sheet, POLICY_SHEET)
    duplicates = (
        parsed.groupBy("sku")
        .count()
        .where("count > 1")
        .selectExpr("sku", f"{string(DUPLICATE_SKU)} AS _repeat")
    )
    rejected = quarantine.filter_rejected_rows(
        join_group_totals(parsed, duplicates, ["sku"]), POLICY_SHEET, "_repeat"
    )
    return quarantine.to_quarantine_schema(rejected, POLICY_SHEET)


def filter_valid_policy_rows(sheet: DataFrame) -> DataFrame:
    """Return the policy sheet rows that ``find_policy_input_violations`` does not report."""
    parsed = cleaning.parse_cells(sheet, POLICY_SHEET)
    agg_exprs = (
        f"min({identifier(name)}) AS {identifier(name)}"
        for name in parsed.columns
        if name != "sku"
    )
    per_sku = parsed.groupBy("sku").agg(*exprs(*agg_exprs, "count(*) AS _rows"))
    return per_sku.where(
        f"_rows = 1 AND {cleaning.is_valid(sheet, POLICY_SHEET)}"
    ).drop("_rows")


def is_supported_level(level_expr: str) -> str:
    return f"{level_expr} IN ({', '.join(map(double, SERVICE_LEVEL_Z))})"


def explode_service_levels(inputs: DataFrame, levels: Iterable[float]) -> DataFrame:
    """Repeat each row once per level, adding the level as a ``service_level`` column."""
    levels = list(levels)
    for level in levels:
        check_service_level(level)
    if len(levels) == 1:
        return inputs.selectExpr("*", f"{double(levels[0])} AS service_level")
    levels_array = f"CAST(array({', '.join(map(double, levels))}) AS ARRAY<DOUBLE>)"
    return inputs.selectExpr("*", f"explode({levels_array}) AS service_level")


def with_reorder_point(inputs: DataFrame) -> DataFrame:
    z_score_cases = " ".join(
        f"WHEN {double(level)} THEN {double(z)}" for level, z in SERVICE_LEVEL_Z.items()
    )
    safety_stock_expr = (
        f"CASE service_level {z_score_cases} END * demand_std * sqrt(lead_time_days)"
    )
    return inputs.selectExpr("*", f"{safety_stock_expr} AS _buffer").selectExpr(
        "* EXCEPT (_buffer)",
        f"{round_up('_buffer')} AS safety_stock",
        f"{round_up('lead_time_demand + safety_stock')} AS reorder_point",
        "try_divide(current_stock, avg_daily_demand) AS days_of_cover",
    )


def with_risk_flag(stock: DataFrame) -> DataFrame:
    """Flag each SKU by comparing its stock with ``reorder_point`` and ``demand_60d``.

    On-order units reduce the stockout gap but never count as excess.
    """
    flag_conditions = {
        WATCH: "stockout_gap > 0 AND excess_units > 0",
        REORDER: "stockout_gap > 0",
        MARKDOWN: "excess_units > 0",
        HEALTHY: "stockout_gap = 0 AND excess_units = 0",
    }
    return stock.selectExpr(
        "*",
        "current_stock + on_order AS inventory_position",
        f"{clip_at_zero('reorder_point - inventory_position')} AS stockout_gap",
        f"{clip_at_zero('current_stock - demand_60d')} AS excess_units",
        f"{case_when(flag_conditions)} AS flag",
    )


def with_risk_details(flagged: DataFrame) -> DataFrame:
    """Add each SKU's decision grid coordinates and its sensitivity to the timing of on-order receipts."""
    return flagged.selectExpr(
        "*",
        f"{clip_at_zero('lead_time_demand - current_stock')} AS immediate_shortfall_units",
        f"{clip_at_zero('inventory_position - demand_60d')} AS incoming_excess_units",
        "lead_time_demand > current_stock AND on_order > 0 AS receipt_timing_warning",
        "stockout_gap / greatest(reorder_point, 1) AS stockout_axis",
        "excess_units / greatest(demand_60d, 1) AS overstock_axis",
    )


def with_quantities(flagged: DataFrame) -> DataFrame:
    """Add order and clearance quantities. Both are zero for a SKU with both a stockout gap and excess stock."""
    shortfall = clip_at_zero("review_demand + safety_stock - inventory_position")
    return flagged.selectExpr(
        "*",
        f"{round_up(shortfall)} AS target_replenishment_qty",
        f"IF(flag != {string(REORDER)}, 0, target_replenishment_qty) AS recommended_order_qty",
        f"IF(flag != {string(MARKDOWN)}, 0, {round_down('excess_units')}) AS clearance_review_units",
    )


def with_exposure(decisions: DataFrame) -> DataFrame:
    return decisions.selectExpr(
        "*",
        "recommended_order_qty * unit_cost AS order_value",
        "excess_units * unit_cost AS excess_inventory_value",
        f"{clip_at_zero('lead_time_demand - inventory_position')} * price AS lead_time_revenue_exposure",
        "immediate_shortfall_units * price AS receipt_delay_revenue_exposure",
        "lead_time_revenue_exposure + excess_units * price AS revenue_at_stake",
    )


def with_advice(decisions: DataFrame) -> DataFrame:
    priority_conditions = (
        "stockout_gap > 0 AND current_stock < lead_time_demand",
        "stockout_gap > 0",
        "excess_units > 0",
        "flag IS NOT NULL",
    )
    order_message = f"format_string({string(ORDER_ACTION)}, recommended_order_qty)"
    action_expr = f"""CASE flag
        WHEN {string(WATCH)} THEN {string(WATCH_ACTION)}
        WHEN {string(REORDER)} THEN IF(recommended_order_qty > 0, {order_message}, {string(EXPEDITE_ACTION)})
        WHEN {string(MARKDOWN)} THEN format_string({string(MARKDOWN_ACTION)}, clearance_review_units)
        WHEN {string(HEALTHY)} THEN {string(HEALTHY_ACTION)}
    END"""
    return decisions.selectExpr(
        "*",
        f"{case_when(dict(zip(PRIORITIES, priority_conditions)))} AS priority",
        f"{action_expr} || IF(receipt_timing_warning, {string(TIMING_WARNING)}, '') AS action",
    )


def apply_policy(inputs: DataFrame) -> DataFrame:
    """Add all policy columns. The input must contain the ``POLICY_INPUTS`` columns and ``service_level``."""
    steps = (
        with_reorder_point,
        with_risk_flag,
        with_risk_details,
        with_quantities,
        with_exposure,
        with_advice,
    )
    for step in steps:
        inputs = step(inputs)
    return inputs


def apply_policy_at_level(
    inputs: DataFrame, service_level: float = DEFAULT_SERVICE_LEVEL
) -> DataFrame:
    return apply_policy(explode_service_levels(inputs, [service_level]))


def urgency_sort_order() -> list[Column | str]:
    """Return the sort keys for an action list: priority, then revenue at stake descending, then SKU."""
    return [
        expr(f"array_position({string_array(PRIORITIES)}, priority)"),
        desc("revenue_at_stake"),
        "sku",
    ]


def with_action_rank(decisions: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    return with_position(decisions, urgency_sort_order(), "action_rank", within)


def _level_pct(level_expr: str) -> str:
    return f"int(rint({level_expr} * 100)) AS service_level_pct"


def compare_service_levels(inputs: DataFrame) -> DataFrame:
    """Return each SKU's decision at every supported level, and whether its flag differs from the default level's."""
    baseline = apply_policy_at_level(inputs).selectExpr(
        *POLICY_INPUTS, "flag AS usual_flag"
    )
    return apply_policy(explode_service_levels(baseline, SERVICE_LEVEL_Z)).selectExpr(
        "sku",
        _level_pct("service_level"),
        "safety_stock",
        "reorder_point",
        "flag",
        "priority",
        "recommended_order_qty",
        "order_value",
        "flag != usual_flag AS flag_changed",
    )


def decision_aggregates() -> list[str]:
    """Return aggregate expressions for SKU counts per flag and the four exposure totals. All are 0 on empty input."""
    flags_by_column = {
        "reorder_skus": REORDER,
        "clearance_skus": MARKDOWN,
        "watch_skus": WATCH,
    }
    return [
        "count(flag) AS skus",
        *(
            f"count_if(flag = {string(flag)}) AS {name}"
            for name, flag in flags_by_column.items()
        ),
        *(f"coalesce(sum({exposure}), 0) AS {exposure}" for exposure in EXPOSURES),
    ]


def compute_exposure_totals(inputs: DataFrame) -> DataFrame:
    """Return SKU counts and exposure totals for every supported service level, even when there are no SKUs."""
    decisions = apply_policy(explode_service_levels(inputs, SERVICE_LEVEL_Z))
    levels = explode_service_levels(
        inputs.sparkSession.range(1, numPartitions=1), SERVICE_LEVEL_Z
    ).drop("id")
    by_level = union_by_name([decisions, levels]).groupBy(
        expr(_level_pct("service_level"))
    )
    return by_level.agg(*exprs(*decision_aggregates()))
