"""Tests that a promotion scenario computes a second forecast only for the promoted SKUs."""

from shelfcast.operators import forecasting
from shelfcast.operators.features import FEATURES
from shelfcast.plans.forecasters import NaiveForecaster
from tests import shop


def test_sku_without_promotion_days_is_forecast_once(spark):
    sales_rows = [
        row for sku in "ABC" for row in shop.sales(sku, [4] * 60)
    ] + shop.sales("NEW", [7] * 5, first=55)
    state_df = NaiveForecaster(shop.make_dataset(spark, sales_daily=sales_rows)).state(
        {shop.day(60): 5}
    )
    prediction_count = spark.sparkContext.accumulator(0)
    promo_index = FEATURES.index("promo")

    def predict(features):
        prediction_count.add(len(features))
        return 1 + features[:, promo_index]

    promo_days_expr = (
        "CASE sku WHEN 'B' THEN array() WHEN 'C' THEN array(4) ELSE array(1) END"
    )
    paths_df = forecasting.forecast_recursive_paths(
        state_df.selectExpr("*", "0D sku_code"),
        {shop.day(60): predict},
        "",
        3,
        plan=promo_days_expr,
    )
    assert {row.sku: (row.path, row.plan) for row in paths_df.collect()} == {
        "A": ([1] * 5, [1, 2, 1]),
        "B": ([1] * 5, [1] * 3),
        "C": ([1] * 5, [1] * 3),
        "NEW": ([7] * 5, [7] * 3),
    }
    assert prediction_count.value == 3 * 5 + 3
