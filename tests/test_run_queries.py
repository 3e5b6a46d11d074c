"""Tests for run-level and delivery-level queries, on a dataset regular enough to compute every result by hand.

SKU A sells 1 to 7 units from Monday to Sunday, B sells ten units a day and C has no sales, all at a price of 5. Every
week is identical, so no SKU needs safety stock. All three methods forecast weekly totals exactly, and the tie is
broken in favor of the model.
"""

from collections import defaultdict

import pytest

from shelfcast.operators import model
from shelfcast.plans.forecasters import NaiveForecaster
from shelfcast.plans.outlook import run_interval_calibration
from shelfcast.settings import FULL_SIZE_MODEL, ModelSettings
from tests import shop
from tests.background import get_query

DAYS = 34 * 7
REVIEW_DAY = DAYS - 7


@pytest.fixture(scope="module")
def asked_for():
    """Collect the settings of each model fit requested by a query."""
    return defaultdict(list)


def test_calibrated_intervals_use_per_week_multiplier(spark, tmp_path):
    forecaster = NaiveForecaster(
        shop.make_dataset(spark, sales_daily=shop.seasonal_sales(3, DAYS))
    )
    run = run_interval_calibration(forecaster, str(tmp_path))
    multipliers = (
        run.table("band_multipliers").toPandas().set_index(["scale", "week"]).multiplier
    )
    for scale, rows_per_sku in (("daily", 56), ("weekly", 8)):
        forecasts_pdf = run.table(f"{scale}_forecasts").where("sku = 'S1'").toPandas()
        spread = (
            forecasts_pdf.upper - forecasts_pdf.forecast
        ) / forecasts_pdf.week.map(multipliers[scale])
        assert (
            spread.tolist() == pytest.approx([spread[0]] * rows_per_sku)
            and multipliers[scale].nunique() > 1
        )
