"""Tests for the shuffle volume of batch SKU lookups."""

from shelfcast.functions.literals import day
from shelfcast.operators import policy, serving
from tests import shop
from tests.metrics import measured


def test_forecast_rows_are_shuffled_once_for_multiple_service_levels(spread_spark):
    skus_df = spread_spark.range(10).selectExpr("string(id) AS sku")
    input_exprs = (f"5 AS {name}" for name in policy.POLICY_INPUTS if name != "sku")
    inputs_df = skus_df.selectExpr("sku", *input_exprs, "true AS inventory_available")
    requests_df = skus_df.selectExpr(
        "sku", "posexplode(array(0.9D, 0.95D, 0.99D)) AS (request_id, service_level)"
    )
    forecasts_df = skus_df.selectExpr(
        "sku",
        f"explode(sequence({day(shop.day(0))}, {day(shop.day(55))})) AS forecast_date",
        "'future' AS row_type",
        "2D AS forecast",
        "1D AS lower",
        "3D AS upper",
    )
    with measured(spread_spark) as metrics:
        results = serving.score_skus(requests_df, inputs_df, forecasts_df).collect()
    assert (
        len(results)
        == len({(row.request_id, row.sku, row.forecast_date) for row in results})
        == 3 * 10 * 56
    )
    assert metrics.rows_shuffled < 2 * 10 * 56
