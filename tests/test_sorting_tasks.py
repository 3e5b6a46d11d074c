"""Tests that tasks sorting sales by SKU receive a bounded number of rows, regardless of compression ratio."""

import pytest

from shelfcast.plans import dataset
from shelfcast.plans.ingestion import Ingestion
from tests import shop
from tests.background import get_query

SKUS, DAYS, TASK_ROWS = 400, 30, 300


@pytest.fixture
def shop_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(dataset, "_SORTED_TASK_ROWS", TASK_ROWS)
    sales_rows = [row for i in range(SKUS) for row in shop.sales(f"S{i}", [1] * DAYS)]
    return shop.write_tables(
        tmp_path, **shop.make_valid_extracts() | {"sales_daily": sales_rows}
    )


def count_skus_per_task(df):
    sku_tasks_pdf = df.selectExpr("sku", "spark_partition_id() AS task").toPandas()
    return sku_tasks_pdf.groupby("task").sku.nunique()


def test_analysis_ready_sort_has_bounded_partition_size(spark, shop_dir):
    sku_counts = count_skus_per_task(
        Ingestion(dataset.Dataset.load(spark, shop_dir))
        .outputs()["analysis_ready"]()
        .frame
    )
    assert sku_counts.sum() == SKUS and sku_counts.max() * DAYS <= 3 * TASK_ROWS


def test_training_frame_sort_has_bounded_partition_size(spark, shop_dir):
    sku_counts = count_skus_per_task(get_query("training_frame")(spark, shop_dir))
    assert sku_counts.sum() == SKUS and sku_counts.max() * DAYS <= 3 * TASK_ROWS
