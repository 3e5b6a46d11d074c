"""Tests for forecasting from a saved model and cold-start backtests of past launches."""

import pytest
from shelfcast.operators import model
from shelfcast.plans.backtest import run_cold_start_validation
from shelfcast.plans.forecasters import ModelForecaster
from shelfcast.plans.renewal import refresh_forecasts
from tests import shop

DAYS, TRAINED_AT = 160, 100
ORIGINS = [shop.day(TRAINED_AT), shop.day(150), shop.day(DAYS - 3)]
TABLES = {
    "sales_daily": shop.seasonal_sales(3, DAYS)
    + shop.sales("YOUNG", [4] * (DAYS - 72), first=72),
    "sku_master": [shop.product(sku) for sku in ("S0", "YOUNG", "NEW")],
}


@pytest.fixture(scope="module")
def trainer(spark):
    return ModelForecaster(shop.make_dataset(spark, **TABLES), shop.FAST_RUN_OPTIONS)


def test_launch_is_backtested_weekly_without_leaking_own_sales_into_peer_forecast(
    spark, tmp_path
):
    sales_rows = shop.sales("OLD", [0.5] * 100) + shop.sales(
        "HIT", [1e18] * 63, first=37
    )
    sales_rows += shop.sales("UNLISTED", [3] * 56, first=44) + shop.sales(
        "TOO-LATE", [3] * 55, first=45
    )
    data = shop.make_dataset(
        spark,
        sales_daily=sales_rows,
        sku_master=[shop.product(sku) for sku in ("OLD", "HIT")],
    )
    run = run_cold_start_validation(data, str(tmp_path))
    assert sorted(run.table("launch_replays").collect()) == [
        ("HIT", 0, shop.day(37), "Tools", 1, 28, None, 56e18),
        ("HIT", 7, shop.day(44), "Tools", 1, 28, 56e18, 56e18),
        ("UNLISTED", 0, shop.day(44), None, 0, None, None, 168),
    ]
    assert run.table("fallback_accuracy").collect() == [
        ("Tools", 7, 1, 100, -100, 0, 0)
    ]
