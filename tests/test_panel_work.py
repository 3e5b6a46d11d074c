"""Tests that feature generation shuffles sales once, even when there are too many held SKUs to broadcast."""

import pytest

from shelfcast.operators import model
from shelfcast.plans import dataset
from shelfcast.plans.feature_table import FeatureTable
from tests import shop
from tests.background import get_query
from tests.metrics import measured

SKUS, DAYS = 20, 40


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    sales_rows = [
        row for index in range(SKUS) for row in shop.sales(f"S{index}", [index] * DAYS)
    ]
    stale_rows = shop.sales("STALE", [1] * (DAYS - 1))
    return shop.write_tables(
        tmp_path_factory.mktemp("panel"),
        **shop.make_valid_extracts() | {"sales_daily": sales_rows + stale_rows},
    )


def test_feature_table_shuffles_sales_once(spread_spark, shop_dir, monkeypatch):
    monkeypatch.setattr(model, "_LARGE_TASK_ROWS", 64)
    data = dataset.Dataset.load(spread_spark, shop_dir)
    assert data.launches and data.held_skus.count() == 1
    with measured(spread_spark) as metrics:
        features_df = FeatureTable(data).before(None)
    assert metrics.rows_shuffled <= (SKUS + 1) * DAYS
    assert dict(features_df.groupBy("sku").count().collect()) == {
        f"S{index}": DAYS - 28 for index in range(SKUS)
    }
    assert features_df.rdd.getNumPartitions() == len(features_df.inputFiles()) == 4


def test_training_frame_shuffles_sales_once(spread_spark, shop_dir, monkeypatch):
    monkeypatch.setattr(dataset, "_SORTED_TASK_ROWS", 100)
    training_df = get_query("training_frame")(spread_spark, shop_dir)
    with measured(spread_spark) as metrics:
        assert len(training_df.collect()) == SKUS * (DAYS - 28)
    assert metrics.rows_shuffled < 1.5 * SKUS * DAYS
