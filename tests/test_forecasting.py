from dataclasses import replace

import numpy as np
import pytest

from shelfcast.errors import DataValidationError
from shelfcast.operators import evaluation, forecasting, model, rollout
from shelfcast.operators.features import FEATURES
from shelfcast.plans.backtest import Backtest, run_backtest
from shelfcast.plans.forecasters import ModelForecaster, NaiveForecaster
from shelfcast.plans.outlook import ForwardForecast
from shelfcast.plans.review import StockReview
from shelfcast.settings import RunOptions
from tests import shop
from tests.comparison import assert_same_table

DAYS = 120


@pytest.fixture(scope="module")
def tables():
    rows = shop.seasonal_sales(4, DAYS) + shop.sales(
        "YOUNG", [1000] * 55, first=DAYS - 55
    )
    return {
        "sales_daily": rows,
        "sku_master": [shop.product(sku) for sku in ("S0", "S1", "YOUNG", "NEW")]
        + [shop.product("ALONE", "Other")],
        "inventory_snapshots": [
            shop.snapshot_row("S0", 90, 50),
            shop.snapshot_row("S1", 89, 50),
            shop.snapshot_row("S1", 100, 50),
        ],
    }


@pytest.fixture(scope="module")
def forecaster(spark, tables):
    return ModelForecaster(
        shop.make_dataset(spark, **tables),
        replace(shop.FAST_RUN_OPTIONS, horizon_days=14),
    )


def test_predictions_are_clipped_at_zero_before_reuse_as_lags():
    def predict_decline(features):
        return (
            features[:, FEATURES.index("lag_7")]
            - 2
            + 5 * features[:, FEATURES.index("promo")]
        )

    promo = np.zeros((1, 21))
    promo[0, 14] = 1
    predictions = rollout.predict_recursively(
        predict_decline,
        shop.day(0),
        np.full((1, 28), 3.0),
        np.ones(1),
        np.ones(1),
        promo,
    )
    assert predictions[0, ::7].tolist() == [1, 0, 3]


def test_data_on_or_after_origin_does_not_leak_into_forecasts_or_decisions(
    spark, forecaster, tables
):
    origin = shop.day(90)
    outlier_values = {"units_sold": "99999", "price": "99999", "promotion": "1"}
    rows = [
        row | outlier_values if row["sale_date"] >= str(origin) else row
        for row in tables["sales_daily"]
    ]
    rows += shop.sales("A-LATECOMER", [7] * 10, first=DAYS - 10)
    perturbed = ModelForecaster(
        shop.make_dataset(spark, **tables | {"sales_daily": rows}), forecaster.options
    )
    assert_same_table(
        *(
            forecasting.explode_daily_forecasts(f.paths({origin: 14}))
            for f in (perturbed, forecaster)
        )
    )
    reviews = [StockReview(f, origin) for f in (perturbed, forecaster)]
    assert_same_table(*(review.decisions for review in reviews))
    assert [row.sku for row in reviews[1].decisions.collect()] == ["S0"]
    assert (
        dict(reviews[1].blockers.drop("review_date").collect())["S1"]
        == "missing_snapshot"
    )


def test_category_fallback_excludes_own_sales_at_any_magnitude(spark):
    units_by_sku = {"A": 0, "B": 0.4, "C": 1e9, "D": 1e17}
    rows = [
        shop.sale_row(sku + suffix, 0, units)
        for sku in units_by_sku
        for suffix, units in (("", units_by_sku[sku]), ("-PEER", 0.3))
    ]
    master_rows = [shop.product(row["sku"], category=row["sku"][0]) for row in rows]
    histories_df = NaiveForecaster(
        shop.make_dataset(spark, sales_daily=rows, sku_master=master_rows)
    ).histories([shop.day(1)])
    expected = dict.fromkeys(units_by_sku, 0.3) | {
        f"{sku}-PEER": units for sku, units in units_by_sku.items()
    }
    assert dict(
        histories_df.select("sku", "fallback_units").collect()
    ) == pytest.approx(expected, rel=1e-15)


def test_review_is_blocked_without_snapshots_on_review_date(forecaster):
    review = StockReview(NaiveForecaster(forecaster.data), shop.day(95))
    assert (review.run_blocker, review.inputs.count()) == (
        "no_snapshot_on_review_date",
        0,
    )


def test_baseline_is_published_for_every_sku_when_it_scores_best(spark):
    rows = shop.sales("A", shop.weekly_pattern(50)) + shop.sales("B", [4, 6], first=48)
    options = replace(shop.FAST_RUN_OPTIONS, horizon_days=10)
    forward_forecast = ForwardForecast(
        Backtest(ModelForecaster(shop.make_dataset(spark, sales_daily=rows), options))
    )
    daily_pdf = forward_forecast.timeline.toPandas()
    assert daily_pdf.forecast.equals(
        daily_pdf.baseline
    ) and not daily_pdf.forecast.equals(daily_pdf.model_forecast)
    assert daily_pdf[daily_pdf.sku == "B"].lower.isna().all()
    assert {row.method for row in forward_forecast.sku_forecasts.collect()} == {
        "Seasonal naive"
    }
    weeks = forward_forecast.weekly.where("sku = 'B'").orderBy("week").collect()
    assert [(week.days, week.week_end, week.forecast) for week in weeks] == [
        (7, shop.day(56), 35),
        (3, shop.day(63), 15),
    ]


def test_best_method_ranks_null_scores_last_and_breaks_ties_by_name(spark):
    def select_best(*scores):
        names = ["Seasonal naive", "Moving average (28d)", "GBT"]
        rows = [(name, "weekly", score) for name, score in zip(names, scores)]
        return evaluation.select_best_method(
            spark.createDataFrame(rows, "model STRING, scale STRING, wape_pct DOUBLE")
        )

    assert [
        select_best(1.0, 1.0, 2.0),
        select_best(9.0, None, None),
        select_best(None, None, None),
    ] == [
        "Moving average (28d)",
        "Seasonal naive",
        "GBT",
    ]


def test_zero_demand_gives_null_percentage_metrics(spark):
    metrics_df = Backtest(
        NaiveForecaster(shop.make_dataset(spark, sales_daily=shop.sales("A", [0] * 70)))
    ).metrics
    assert {
        (row.mae, row.wape_pct, row.bias_pct, row.mape_pct)
        for row in metrics_df.collect()
    } == {(0, None, None, None)}


def test_strict_backtest_requires_eight_weeks_of_history_before_first_fold(
    spark, tmp_path
):
    data = shop.make_dataset(spark, sales_daily=shop.sales("A", [1] * 223))
    with pytest.raises(DataValidationError, match="short_history"):
        run_backtest(NaiveForecaster(data, RunOptions(strict=True)), str(tmp_path))
