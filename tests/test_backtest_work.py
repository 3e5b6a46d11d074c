"""Tests for the intermediate data a backtest materializes for downstream steps."""

import pytest

from shelfcast.functions.literals import day
from shelfcast.operators import evaluation
from shelfcast.plans.backtest import Backtest
from shelfcast.plans.forecasters import NaiveForecaster
from tests import shop
from tests.metrics import measured


def test_staging_table_has_one_row_per_sku_and_fold(spark):
    backtest = Backtest(
        NaiveForecaster(
            shop.make_dataset(spark, sales_daily=shop.seasonal_sales(4, 240))
        )
    )
    expected = sorted(backtest.forecast_folds().collect())
    with measured(spark) as metrics:
        assert sorted(backtest.predictions.collect()) == expected
    assert (metrics.rows_written, len(expected)) == (4 * 3, 4 * 3 * 56)


@pytest.mark.parametrize(("days", "collected"), [(56, False), (120, True)])
def test_actuals_are_ordered_by_date_and_use_collect_list_only_for_long_folds(
    spark, capsys, days, collected
):
    start = day(shop.day(0))
    sales = spark.range(2 * days - 1, -3, -1).selectExpr(
        "'A' AS sku",
        f"date_add({start}, int(id)) AS sale_date",
        "double(id % 5) AS units_sold",
    )
    paths = spark.range(2).selectExpr(
        "'A' AS sku", f"date_add({start}, int(id) * {days}) AS origin"
    )
    result = evaluation.with_actual_paths(paths, sales, shop.day(0), days)
    result.explain()
    assert ("collect_list" in capsys.readouterr().out) == collected
    expected = {
        shop.day(fold_start): [
            offset % 5 for offset in range(fold_start, fold_start + days)
        ]
        for fold_start in (0, days)
    }
    assert {row.origin: row.actual_path for row in result.collect()} == expected
