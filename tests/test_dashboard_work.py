"""Test the shuffle volume of dashboard queries when no table is small enough to broadcast."""

from shelfcast.functions.literals import day
from shelfcast.operators import serving
from tests import shop
from tests.metrics import measured


def test_drilldown_joins_only_future_rows_to_weekly_forecasts(spread_spark):
    origin = day(shop.day(0))
    forecasts_df = spread_spark.range(-1000, 7).selectExpr(
        "string(id DIV 9999) AS sku",
        f"date_add({origin}, int(id)) AS forecast_date",
        "IF(id < 0, 'backtest', 'future') AS row_type",
        f"date_sub({origin}, IF(id < 0, 1000, 0)) AS origin",
        *(f"1D AS {name}" for name in ("actual", "forecast", "lower", "upper")),
    )
    weekly_df = (
        spread_spark.range(1)
        .selectExpr(
            "string(id) AS sku",
            f"{origin} AS origin",
            "1 AS week",
            "7D AS forecast",
            "6D AS lower",
            "8D AS upper",
        )
        .localCheckpoint()
    )
    with measured(spread_spark) as metrics:
        rows = serving.build_sku_drilldown(weekly_df, forecasts_df, weekly_df).collect()
    sorted_rows = sorted(rows, key=lambda row: row.forecast_date)
    assert [row.week_forecast for row in sorted_rows] == [None] * 1000 + [7] * 7
    assert metrics.rows_shuffled < 1100
