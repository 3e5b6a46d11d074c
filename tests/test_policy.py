import pytest

from shelfcast.errors import DataValidationError
from shelfcast.operators import policy, stock
from shelfcast.plans.review import run_sheet_review
from shelfcast.settings import RunOptions
from tests import shop

POLICY_ROWS = [
    shop.policy_row("SHORT", 0),
    shop.policy_row("EXCESS", 100),
    shop.policy_row("BOTH", 100, demand_std=40),
    shop.policy_row("FINE", 20),
    shop.policy_row("INBOUND", 0, on_order=20),
    shop.policy_row("ALMOST", 10.5, lead_time_demand=10.2, review_demand=10.2),
]


def test_decisions_match_hand_calculated_values(spark, tmp_path):
    run = run_sheet_review(
        shop.frame(spark, "policy_inputs", POLICY_ROWS), str(tmp_path)
    )
    ranked_df = run.table("recommendations").orderBy("action_rank")
    decisions_df = ranked_df.select(
        "sku",
        "flag",
        "priority",
        "safety_stock",
        "reorder_point",
        "recommended_order_qty",
        "clearance_review_units",
        "order_value",
        "revenue_at_stake",
    )
    assert decisions_df.collect() == [
        ("SHORT", "Reorder now", "Critical", 0, 10, 20, 0, 40, 50),
        ("BOTH", "Watch / volatile", "High", 114, 124, 0, 0, 0, 200),
        ("ALMOST", "Reorder now", "High", 0, 11, 0, 0, 0, 0),
        ("EXCESS", "Markdown / clear", "Medium", 0, 10, 0, 40, 0, 200),
        ("FINE", "Healthy", "Low", 0, 10, 0, 0, 0, 0),
        ("INBOUND", "Healthy", "Low", 0, 10, 0, 0, 0, 0),
    ]
    actions = {row.sku: row.action for row in ranked_df.collect()}
    assert actions["SHORT"] == "Order 20 units now; verify receipt timing"
    assert actions["ALMOST"] == policy.EXPEDITE_ACTION
    assert actions["INBOUND"] == policy.HEALTHY_ACTION + policy.TIMING_WARNING


def test_null_stock_yields_null_decision(spark):
    [row] = policy.apply_policy_at_level(
        shop.frame(spark, "policy_inputs", [shop.policy_row("A", None)])
    ).collect()
    assert (
        row.flag,
        row.priority,
        row.recommended_order_qty,
        row.clearance_review_units,
        row.action,
    ) == (None,) * 5


def test_quantity_beyond_bigint_range_is_formatted_without_exponent(spark):
    [row] = policy.apply_policy_at_level(
        shop.frame(
            spark, "policy_inputs", [shop.policy_row("A", 0, review_demand=1e20)]
        )
    ).collect()
    assert row.action.startswith(f"Order {10**20} units")


def test_rejects_invalid_policy_sheets_and_service_levels(spark, tmp_path):
    policy_df = shop.frame(spark, "policy_inputs", POLICY_ROWS + POLICY_ROWS[:1])
    with pytest.raises(ValueError, match="not supported"):
        RunOptions(service_level=0.8)
    with pytest.raises(DataValidationError, match="missing_columns"):
        policy.filter_valid_policy_rows(policy_df.drop("price"))
    with pytest.raises(DataValidationError, match="duplicate_sku"):
        run_sheet_review(policy_df, str(tmp_path), RunOptions(strict=True))


def test_demand_windows_start_at_first_forecast_row(spark):
    forecast_rows = [
        (shop.day(0), sku, shop.day(step), float(step))
        for sku in "ABC"
        for step in range(1, 61)
    ]
    forecasts_df = spark.createDataFrame(
        forecast_rows, "origin DATE, sku STRING, forecast_date DATE, forecast DOUBLE"
    )
    snapshot_rows = [
        ("A", shop.day(0), 3),
        ("B", shop.day(-1), 3),
        ("C", shop.day(0), 54),
    ]
    snapshots_df = spark.createDataFrame(
        snapshot_rows, "sku STRING, snapshot_date DATE, lead_time_days INT"
    )
    assert [
        row[4:]
        for row in stock.compute_demand_windows(forecasts_df, snapshots_df)
        .orderBy("sku")
        .collect()
    ] == [
        (None, 6, 55, 1830),
        ("missing_snapshot", None, None, None),
        ("forecast_too_short", None, None, None),
    ]
