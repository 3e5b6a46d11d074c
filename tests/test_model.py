from dataclasses import replace

import numpy as np
import pytest

from shelfcast.errors import SavedRunError
from shelfcast.functions.literals import day
from shelfcast.operators import model, rollout
from shelfcast.operators.features import (
    FEATURES,
    LABEL,
    build_feature_frame,
    compute_sku_levels,
)
from shelfcast.plans.forecasters import ModelForecaster
from shelfcast.settings import FULL_SIZE_MODEL, ModelSettings, RunOptions
from shelfcast.sources import files
from tests import shop

SMALL_MODEL_SETTINGS = ModelSettings(trees=4, split_candidates=256)


@pytest.fixture(scope="module")
def features(spark):
    return ModelForecaster(
        shop.make_dataset(spark, sales_daily=shop.seasonal_sales(6, 200))
    ).features


@pytest.fixture(scope="module")
def fit(features):
    return model.fit_demand_model(features, SMALL_MODEL_SETTINGS)


@pytest.fixture(scope="module")
def scored(features, fit):
    return (
        model.predict_one_day_ahead(features, fit.trees)
        .orderBy("sku", "sale_date")
        .toPandas()
    )


def matrix(pdf):
    return pdf[list(FEATURES)].to_numpy(float)


def test_scoring_features_match_training_features(scored):
    sku_pdf = scored[scored.sku == "S2"]
    units = sku_pdf[LABEL].to_numpy()
    for index in range(28, len(sku_pdf)):
        row = sku_pdf.iloc[[index]]
        covariates = (row[name].to_numpy() for name in ("sku_code", "price", "promo"))
        scoring_features = rollout.build_day_features(
            row.sale_date.item(), units[None, index - 28 : index], *covariates
        )
        np.testing.assert_allclose(scoring_features, matrix(row), rtol=1e-12)


def test_features_do_not_leak_same_day_or_future_sales(spark):
    units = shop.weekly_pattern(70)
    rows = (
        shop.sales("A", units)
        + shop.sales("B", units[:60] + [9999] * 10)
        + shop.sales("FLAT", [0.1] * 70)
    )
    features_df = build_feature_frame(
        shop.make_dataset(spark, sales_daily=rows).sales
    ).where(f"sale_date = {day(shop.day(60))}")
    baseline_row, perturbed_row, constant_row = (
        features_df.orderBy("sku").select(*FEATURES).collect()
    )
    assert baseline_row == perturbed_row
    assert constant_row.roll_std_28 == 0


def test_exported_trees_match_spark_predictions(fit, scored):
    predictions = np.maximum(model.extract_tree_ensemble(fit.trees)(matrix(scored)), 0)
    np.testing.assert_allclose(predictions, scored.prediction, rtol=1e-12, atol=1e-12)


def test_first_tree_leaf_values_equal_label_means_over_all_rows(fit, scored):
    ensemble = model.extract_tree_ensemble(fit.trees)
    first_tree = ensemble._replace(roots=ensemble.roots[:1])
    labels_by_leaf = scored[LABEL].groupby(first_tree(matrix(scored)))
    assert len(labels_by_leaf) > 8
    assert labels_by_leaf.size().min() >= SMALL_MODEL_SETTINGS.min_rows_per_leaf
    np.testing.assert_allclose(labels_by_leaf.mean(), labels_by_leaf.mean().index)
    assert (fit.rows, fit.last_date) == (len(scored), scored.sale_date.max())


@pytest.mark.parametrize("rows", [1_000, 120_000])
def test_model_learns_price_effect_on_small_and_large_datasets(spark, rows):
    noise_exprs = (
        f"pmod(xxhash64(id, '{name}'), 50) AS {name}"
        for name in FEATURES
        if name != "price"
    )
    training_df = spark.range(rows).selectExpr(
        "string(id) AS sku",
        f"{day(shop.day(0))} AS sale_date",
        *noise_exprs,
        "IF(id % 2 = 0, 10D, 20D) AS price",
        f"600 / price AS {LABEL}",
    )
    scored_df = model.predict_one_day_ahead(
        training_df, model.fit_demand_model(training_df, SMALL_MODEL_SETTINGS).trees
    )
    assert dict(
        scored_df.groupBy("price").avg("prediction").collect()
    ) == pytest.approx({10: 60, 20: 30})


def test_saved_model_reloads_and_reports_feature_importance(
    spark, features, fit, scored, tmp_path
):
    model.save_model(spark, fit, SMALL_MODEL_SETTINGS, str(tmp_path))
    reloaded = model.load_model(spark, str(tmp_path))
    np.testing.assert_array_equal(
        *(
            model.extract_tree_ensemble(trees)(matrix(scored))
            for trees in (reloaded, fit.trees)
        )
    )
    assert (
        files.read_json(spark, f"{tmp_path}/model.json")["settings"]["trees"]
        == SMALL_MODEL_SETTINGS.trees
    )

    importances = dict(model.feature_importance(spark, str(tmp_path)).collect())
    assert tuple(importances) == FEATURES
    assert sum(importances.values()) == pytest.approx(100)
    assert importances["price"] == 0 < importances["promo"]


def test_rejects_saved_model_with_mismatched_features(spark, tmp_path):
    files.create_json(
        spark, f"{tmp_path}/model.json", {"fitted": True, "features": ["price"]}
    )
    with pytest.raises(SavedRunError):
        model.load_model(spark, str(tmp_path))


def test_training_requires_at_least_thirty_rows(spark, features, tmp_path):
    def get_first_rows(count):
        return features.where(f"sku = 'S0' AND sale_date < {day(shop.day(28 + count))}")

    assert (
        model.fit_demand_model(get_first_rows(29), SMALL_MODEL_SETTINGS).trees is None
    )
    stump = model.fit_demand_model(get_first_rows(30), SMALL_MODEL_SETTINGS)
    mean_units = get_first_rows(30).toPandas()[LABEL].mean()
    assert model.extract_tree_ensemble(stump.trees)(
        np.zeros((1, len(FEATURES)))
    ) == pytest.approx(mean_units)
    for name, fit, expected_importances in (
        ("none", model.FitResult(), []),
        ("stump", stump, [0] * len(FEATURES)),
    ):
        model.save_model(spark, fit, SMALL_MODEL_SETTINGS, f"{tmp_path}/{name}")
        assert [
            row.importance
            for row in model.feature_importance(spark, f"{tmp_path}/{name}").collect()
        ] == expected_importances


def test_subsampled_fit_is_independent_of_row_order_and_future_sales(
    spark, scored, monkeypatch
):
    monkeypatch.setattr(model, "_SMALL_TASK_ROWS", 512)
    options = RunOptions(model=replace(FULL_SIZE_MODEL, trees=2, max_depth=3))
    origin = shop.day(150)
    rows = shop.seasonal_sales(6, 200)
    history_rows = [row for row in rows if row["sale_date"] < str(origin)]
    extended_rows = rows[::-1] + [
        row
        for sku in range(30)
        for row in shop.sales(f"LATER{sku}", [9] * 50, first=150)
    ]
    baseline, extended = (
        ModelForecaster(shop.make_dataset(spark, sales_daily=sales), options)
        for sales in (history_rows, extended_rows)
    )
    assert [
        forecaster.features.rdd.getNumPartitions()
        for forecaster in (baseline, extended)
    ] == [2, 8]
    np.testing.assert_allclose(
        *(
            forecaster.predictors([origin])[origin](matrix(scored))
            for forecaster in (baseline, extended)
        )
    )


def test_demand_level_has_four_week_half_life_in_training_and_forecasting(spark):
    units = [8] * 100 + [0] * 85
    sales_df = shop.make_dataset(spark, sales_daily=shop.sales("A", units)).sales
    origin_offsets = [100, 128, 156, 184]
    expected = {shop.day(n): shop.level(units[:n]) for n in origin_offsets}
    training_levels = dict(
        build_feature_frame(sales_df).select("sale_date", "sku_code").collect()
    )
    assert {origin: training_levels[origin] for origin in expected} == pytest.approx(
        expected
    )
    assert dict(
        compute_sku_levels(sales_df, list(expected)).drop("sku").collect()
    ) == pytest.approx(expected)
    assert list(expected.values()) == pytest.approx([8, 4, 2, 1], rel=0.1)
