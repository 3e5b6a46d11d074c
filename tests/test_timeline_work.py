"""Tests that forecasts stay at one row per path and are only exploded to daily rows when the table is written."""

import pytest

from shelfcast.plans.forecasters import NaiveForecaster
from shelfcast.plans.ingestion import Ingestion
from shelfcast.plans.planning import Plan
from shelfcast.settings import SEASONAL_NAIVE
from shelfcast.sources.runs import publish
from tests import shop
from tests.metrics import measured


@pytest.fixture(scope="module")
def plan(spread_spark):
    dataset = shop.make_dataset(spread_spark, sales_daily=shop.seasonal_sales(6, 240))
    plan = Plan(NaiveForecaster(dataset), Ingestion(dataset), SEASONAL_NAIVE)
    assert plan.outlook.paths.count() == plan.backtest.error_profile.count() == 6
    return plan


def test_adding_prediction_intervals_does_not_shuffle_daily_rows(spread_spark, plan):
    timeline_df = plan.outlook.timeline
    with measured(spread_spark) as metrics:
        timeline_pdf = timeline_df.toPandas()
    assert timeline_pdf.groupby("row_type").upper.count().to_dict() == {
        "backtest": 0,
        "future": 6 * 56,
    }
    assert metrics.rows_shuffled == 2 * 6


def test_bucketed_write_does_not_shuffle_daily_rows(spread_spark, plan, tmp_path):
    forecasts = plan.outputs()["forecasts"]()
    with measured(spread_spark) as metrics:
        published_df = publish(
            spread_spark, str(tmp_path), {"forecasts": forecasts}
        ).table("forecasts")
    assert metrics.rows_written == 6 * 4 * 56
    assert metrics.rows_shuffled < 6 * 10
    bucket_dirs = [path.rpartition("/")[0] for path in published_df.inputFiles()]
    assert len(bucket_dirs) == len(set(bucket_dirs)) > 1
