"""Test that boosting over column blocks matches Spark ML's model without shuffling at every tree level."""

import gc
from contextlib import closing
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.functions.literals import day
from shelfcast.operators import boosting, histograms, model
from shelfcast.operators.features import FEATURES, LABEL
from shelfcast.plans.forecasters import ModelForecaster
from shelfcast.plans.outlook import run_forward_forecast
from shelfcast.settings import ModelSettings, RunOptions
from tests import shop
from tests.metrics import measured

SETTINGS = ModelSettings(trees=4, max_depth=4)


@pytest.fixture(scope="module")
def frame(spark):
    """Return training data with low- and high-cardinality features, including negative and zero values."""
    feature_exprs = (
        f"pmod(xxhash64(id, {n}), {3 * 2**n}) - {n} AS {name}"
        for n, name in enumerate(FEATURES)
    )
    df = spark.range(110_000, numPartitions=3).selectExpr(
        "id", f"{day(shop.day(0))} AS sale_date", *feature_exprs
    )
    return df.selectExpr(
        "*",
        f"dow * sqrt(abs(lag_28)) + roll_std_28 / 99 + pmod(hash(id), 9) AS {LABEL}",
    )


@pytest.fixture(scope="module")
def rows(frame):
    return frame.select(*FEATURES, LABEL).toArrow().to_pandas()


def predictions(fit, pdf):
    return model.extract_tree_ensemble(fit.trees)(pdf[list(FEATURES)].to_numpy(float))


def test_block_training_matches_spark_ml_without_per_tree_shuffles(
    spark, frame, rows, tmp_path, monkeypatch
):
    with measured(spark) as stump_metrics:
        model.fit_demand_model(frame, ModelSettings(trees=1, max_depth=1))
    with measured(spark) as ensemble_metrics:
        block_fit = model.fit_demand_model(frame, SETTINGS)
    assert ensemble_metrics.rows_shuffled == stump_metrics.rows_shuffled

    monkeypatch.setattr(model, "_LEAST_ROWS_FOR_BLOCKS", len(rows) + 1)
    spark_ml_fit = model.fit_demand_model(frame, SETTINGS)
    np.testing.assert_allclose(
        predictions(block_fit, rows), predictions(spark_ml_fit, rows), rtol=1e-10
    )
    importances = []
    for name, fit in (("blocks", block_fit), ("rows", spark_ml_fit)):
        model.save_model(spark, fit, SETTINGS, f"{tmp_path}/{name}")
        importances.append(
            dict(model.feature_importance(spark, f"{tmp_path}/{name}").collect())
        )
    assert importances[0] == pytest.approx(importances[1])


def test_subsampling_respects_rate_and_is_unaffected_by_checkpoints(
    spark, frame, rows, tmp_path, monkeypatch
):
    settings = replace(
        SETTINGS, trees=6, max_depth=2, row_sampling=0.8, feature_sampling=0.8
    )
    base_fit = model.fit_demand_model(frame, settings)
    monkeypatch.setattr(boosting, "_CACHINGS_PER_CHECKPOINT", 1)
    np.testing.assert_allclose(
        predictions(model.fit_demand_model(frame, settings), rows),
        predictions(base_fit, rows),
    )

    model.save_model(spark, base_fit, settings, str(tmp_path))
    roots_df = (
        spark.read.parquet(f"{tmp_path}/trees/data")
        .where("nodeData.id = 0")
        .select("nodeData.rawCount")
    )
    sample_sizes = [count for (count,) in roots_df.collect()]
    assert (
        sample_sizes == pytest.approx([0.8 * len(rows)] * 6, rel=0.01)
        and len(set(sample_sizes)) > 1
    )


def test_binning_is_exact_with_few_binary_searches(monkeypatch):
    values = np.random.default_rng(0).lognormal(0, 1, 50_000) - 1
    bin_edges = [
        np.quantile(values, np.linspace(0.01, 0.99, count))
        for count in (0, 1, 2, 127, 128, 254)
    ]
    all_edges = np.concatenate(bin_edges)
    values = np.concatenate(
        [
            values,
            all_edges,
            np.nextafter(all_edges, 99),
            np.nextafter(all_edges, -99),
            [-1e308, 1e308],
        ]
    )
    expected = [np.searchsorted(edges, values) for edges in bin_edges]

    search_sizes = []
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda a, v: search_sizes.append(len(v)) or a.searchsorted(v),
    )
    [block] = histograms.packed(
        bin_edges, [pa.record_batch([values] * 7, names=list("abcdefg"))]
    )
    np.testing.assert_array_equal(
        histograms.unpacked(bin_edges, block.to_pylist()[0].values())[1], expected
    )
    assert sum(search_sizes) < 0.05 * np.size(expected)


def test_multi_origin_fits_share_one_binning_pass_and_match_individual_fits(
    spark, monkeypatch
):
    monkeypatch.setattr(model, "_LEAST_ROWS_FOR_BLOCKS", 400)
    monkeypatch.setattr(histograms, "_BLOCK_ROWS", 100)
    options = RunOptions(
        model=replace(
            SETTINGS, trees=2, max_depth=3, row_sampling=0.8, split_candidates=200
        )
    )
    data = shop.make_dataset(spark, sales_daily=shop.seasonal_sales(6, 200))
    origins = [shop.day(offset) for offset in (60, 120, 121, 200)]
    single_fits = {
        origin: ModelForecaster(data, options).fit_at(origin) for origin in origins
    }

    passes, original_binned = [], boosting._binned
    monkeypatch.setattr(
        boosting,
        "_binned",
        lambda *args: passes.append(original_binned(*args)) or passes[-1],
    )
    batch_fits = ModelForecaster(data, options).fit_all(origins)
    assert [binned.blocks.is_cached for binned in passes] == [False]
    for origin, fit in batch_fits.items():
        assert fit.audit() == single_fits[origin].audit()
        for actual, expected in zip(
            model.extract_tree_ensemble(fit.trees),
            model.extract_tree_ensemble(single_fits[origin].trees),
        ):
            np.testing.assert_array_equal(actual, expected)


def test_forward_forecast_final_fit_shares_binning_pass_with_folds(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(model, "_LEAST_ROWS_FOR_BLOCKS", 400)
    passes, original_binned = [], boosting._binned
    monkeypatch.setattr(
        boosting, "_binned", lambda *args: passes.append(args) or original_binned(*args)
    )
    options = RunOptions(
        model=ModelSettings(trees=1, max_depth=1), horizon_days=7, folds=1
    )
    data = shop.make_dataset(spark, sales_daily=shop.seasonal_sales(6, 120))
    run = run_forward_forecast(ModelForecaster(data, options), str(tmp_path))
    assert [audit["fitted_rows"] for audit in run.manifest["fit_audits"]] == [
        6 * 85,
        6 * 92,
    ]
    assert len(passes) == 1


@pytest.mark.parametrize(("splits", "nodes"), [([], [0]), ([(0, 0, 99)], [2, 1])])
def test_low_cardinality_features_share_one_scatter_add_with_correct_histograms(
    monkeypatch, splits, nodes
):
    rng = np.random.default_rng(0)
    bin_counts = [255, 7, 12, 2, 1, 2, 200]
    bins = np.array([rng.integers(count, size=5000) for count in bin_counts], np.uint8)
    residuals = rng.random(5000)
    leaves = 1 + (bins[0] > 99) if splits else np.zeros(5000)

    with monkeypatch.context() as patch:
        patch.setattr(np, "add", add_spy := Mock(wraps=np.add))
        [actual] = histograms.node_histograms(
            splits, nodes, bin_counts, 1.0, 0, [(0, bins, residuals)]
        )
    assert add_spy.at.call_count == 3
    for feature_bins, feature_hists in zip(bins, actual):
        for node, hist in zip(nodes, feature_hists):
            np.testing.assert_array_equal(
                hist.imag, np.bincount(feature_bins, leaves == node, 255)
            )
            np.testing.assert_allclose(
                hist.real,
                np.bincount(feature_bins, residuals * (leaves == node), 255),
                rtol=1e-12,
            )


def test_concurrent_fits_split_cores_and_match_individual_fit(spark, monkeypatch):
    monkeypatch.setattr(model, "_LEAST_ROWS_FOR_BLOCKS", 400)
    monkeypatch.setattr(model, "_SMALL_TASK_ROWS", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    monkeypatch.setattr(
        boosting, "_Residuals", residuals_spy := Mock(wraps=boosting._Residuals)
    )
    options = RunOptions(model=ModelSettings(trees=2, max_depth=2))
    data = shop.make_dataset(spark, sales_daily=shop.seasonal_sales(6, 130))
    origins = [shop.day(120), shop.day(130)]
    single_fit = ModelForecaster(data, options).fit_at(origins[0])
    concurrent_fit = ModelForecaster(data, options).fit_all(origins)[origins[0]]
    assert [
        call.args[1].getNumPartitions() for call in residuals_spy.call_args_list
    ] == [8, 4, 4]
    for actual, expected in zip(
        model.extract_tree_ensemble(concurrent_fit.trees),
        model.extract_tree_ensemble(single_fit.trees),
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-10)


def test_residual_pass_leaves_few_gc_tracked_objects_on_worker(spark):
    blocks = spark.sparkContext.parallelize(
        [(0, np.zeros((1, 1), np.uint8), np.zeros(1))], 1
    )
    with closing(boosting._Residuals(spark, blocks)) as residuals:
        assert residuals.summed(
            lambda partition: [len(list(partition)) * len(gc.get_objects())]
        ) in range(1, 25_000)
