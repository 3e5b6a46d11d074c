"""Queries that apply the stock policy to ``policy_inputs``, a sheet maintained manually by planners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import policy
from shelfcast.plans.review import run_sheet_review
from shelfcast.queries.inputs import make_output_dir
from shelfcast.sources.extracts import read_table
from shelfcast.sources.specs import POLICY_SHEET


def _read_valid_policy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy.filter_valid_policy_rows(read_table(spark, data_dir, POLICY_SHEET))


def policy_input_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy input rows that fail validation, with the rejection reason."""
    return policy.find_policy_input_violations(
        read_table(spark, data_dir, POLICY_SHEET)
    ).select("sku", "reason")


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute safety stock, reorder point and days of cover at the 95% service level."""
    return policy.apply_policy_at_level(
        _read_valid_policy_rows(spark, data_dir)
    ).selectExpr(
        "sku", "inventory_position", "safety_stock", "reorder_point", "days_of_cover"
    )


def risk_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each SKU by stockout and overstock risk, and flag those that depend on on-time receipts."""
    return policy.apply_policy_at_level(
        _read_valid_policy_rows(spark, data_dir)
    ).selectExpr(
        "sku",
        "stockout_gap",
        "immediate_shortfall_units",
        "excess_units",
        "incoming_excess_units",
        "receipt_timing_warning",
        "flag",
        "stockout_axis",
        "overstock_axis",
    )


def order_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order and clearance quantities, with the spend, excess stock value and revenue at risk."""
    return policy.apply_policy_at_level(
        _read_valid_policy_rows(spark, data_dir)
    ).selectExpr(
        "sku",
        "target_replenishment_qty",
        "recommended_order_qty",
        "clearance_review_units",
        *policy.EXPOSURES,
        "revenue_at_stake",
    )


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single prioritised list of reorder and clearance actions."""
    run = run_sheet_review(
        read_table(spark, data_dir, POLICY_SHEET), make_output_dir(spark)
    )
    return run.table("recommendations").selectExpr(
        "sku",
        "action_rank",
        "priority",
        "flag",
        "recommended_order_qty",
        "clearance_review_units",
        "revenue_at_stake",
        "action",
    )


def service_level_whatif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each SKU's stock decision across the supported service levels, without rerunning the forecast."""
    return policy.compare_service_levels(_read_valid_policy_rows(spark, data_dir))


def exposure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total proposed spend, excess stock value and revenue exposures at each service level."""
    return policy.compute_exposure_totals(_read_valid_policy_rows(spark, data_dir))
