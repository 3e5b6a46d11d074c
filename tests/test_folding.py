"""Test block-wise aggregation by SKU. Lowered thresholds force small inputs through this large-table code path."""

import random

import pytest

from shelfcast.functions.literals import day
from shelfcast.operators import cleaning, folding, series
from shelfcast.queries.statements import build_query_sql
from shelfcast.sources.extracts import read_table
from shelfcast.sources.specs import SALES
from shelfcast.streaming.ledger import SalesLedger
from shelfcast.streaming.restatements import ForecastMonitor, RestatedSales
from tests import shop
from tests.background import get_query
from tests.comparison import assert_same_table, run_sql
from tests.metrics import measured


@pytest.fixture
def in_blocks(spark, monkeypatch):
    monkeypatch.setattr(folding, "_LARGE_BYTES", 1)
    monkeypatch.setattr(folding, "_ROWS_AT_ONCE", 300)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    return session


@pytest.fixture
def shuffled_dir(tmp_path):
    """Write 400 days of sales for three SKUs, with every row duplicated and in random order."""
    rows = [
        row for sku in "ABC" for row in shop.sales(sku, shop.weekly_pattern(400))
    ] * 2
    random.Random(0).shuffle(rows)
    return shop.write_tables(tmp_path, sales_daily=rows)


@pytest.mark.parametrize(
    "name",
    ["clean_sales", "clean_inventory", "ingest_analysis_ready", "training_frame"],
)
def test_blockwise_cleaning_matches_reference_sql(in_blocks, odd_shop_dir, name):
    assert_same_table(
        get_query(name)(in_blocks, odd_shop_dir),
        run_sql(odd_shop_dir, build_query_sql(name)),
    )


def test_cleaning_shuffles_blocks_and_partitions_by_sku(in_blocks, shuffled_dir):
    with measured(in_blocks) as metrics:
        sales_df = cleaning.clean_rows(
            read_table(in_blocks, shuffled_dir, SALES), SALES
        )
    assert metrics.rows_shuffled <= 3 * 2400 / 300
    with measured(in_blocks) as metrics:
        assert [
            row.observed_days for row in series.build_series_profile(sales_df).collect()
        ] == [400] * 3
    assert metrics.rows_shuffled == 3


def test_detects_key_conflicts_across_blocks_including_null_vs_non_null(
    in_blocks, tmp_path
):
    base_row = shop.sale_row("A", 0, 1)
    null_currency_row = shop.sale_row("B", 0, 1) | {"currency": None}
    rows = [
        base_row | {"units_sold": "2"},
        *[base_row] * 700,
        *[null_currency_row, null_currency_row | {"sku": "C"}] * 200,
    ]
    source_dir = shop.write_tables(
        tmp_path, sales_daily=[*rows, null_currency_row | {"currency": "XTS"}]
    )
    clean_df = cleaning.clean_rows(read_table(in_blocks, source_dir, SALES), SALES)
    assert [tuple(row) for row in clean_df.select("sku", "currency").collect()] == [
        ("C", None)
    ]


def test_monitor_does_not_shuffle_or_write_days_without_a_forecast(
    spark, shuffled_dir, tmp_path
):
    date_literal = day(shop.day(0))
    forecasts_df = spark.range(1).selectExpr(
        "'A' sku",
        f"{date_literal} origin",
        f"{date_literal} forecast_date",
        "3D planned_units",
    )
    job = ForecastMonitor(spark, f"{tmp_path}/job", forecasts_df)
    with measured(spark) as metrics:
        job.apply(read_table(spark, shuffled_dir, SALES), 0)
    assert max(metrics.rows_shuffled, metrics.rows_written) < 100
    assert [(row.sku, row.absolute_error) for row in job.result().collect()] == [
        ("A", 2)
    ]


@pytest.mark.parametrize(
    "name",
    ["sales_restatement_merge", "stream_demand_state", "stream_forecast_monitor"],
)
def test_blockwise_restatement_matches_reference_sql(in_blocks, odd_shop_dir, name):
    assert_same_table(
        get_query(name)(in_blocks, odd_shop_dir),
        run_sql(odd_shop_dir, build_query_sql(name)),
    )


def test_restated_sales_use_row_level_shuffle_only_for_bucketing(
    in_blocks, shuffled_dir, tmp_path
):
    job = RestatedSales(in_blocks, f"{tmp_path}/job")
    with measured(in_blocks) as metrics:
        job.apply(read_table(in_blocks, shuffled_dir, SALES), 0)
    assert job.result().count() == 1200
    assert metrics.rows_shuffled <= 1200 + 3 * 2400 / 300


@pytest.mark.parametrize("name", ["stream_sales_ingest", "stream_category_demand"])
def test_blockwise_ledger_matches_reference_sql(in_blocks, odd_shop_dir, name):
    assert_same_table(
        get_query(name)(in_blocks, odd_shop_dir),
        run_sql(odd_shop_dir, build_query_sql(name)),
    )


def test_ledger_uses_row_level_shuffle_only_for_bucketing(
    in_blocks, shuffled_dir, tmp_path
):
    job = SalesLedger(in_blocks, f"{tmp_path}/job")
    with measured(in_blocks) as metrics:
        job.apply(read_table(in_blocks, shuffled_dir, SALES), 0)
    assert job.result().count() == 1200
    assert metrics.rows_shuffled <= 1200 + 3 * 2400 / 300
