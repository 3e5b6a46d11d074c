"""Train, score and persist a single gradient-boosted tree demand model for all SKUs as a Spark ML model."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import asdict
from datetime import date
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, pandas_udf, struct

from shelfcast.concurrency import run_named_in_parallel
from shelfcast.errors import SavedRunError
from shelfcast.functions.literals import (
    day,
    double,
    empty_table,
    exprs,
    string,
    string_array,
)
from shelfcast.operators.boosting import (
    BinnedDataset,
    BlockGBTRegressor,
    SharedBinnedBlocks,
    compute_bin_edges,
)
from shelfcast.operators.features import FEATURES, LABEL, LAGS
from shelfcast.operators.rollout import TreeEnsemble
from shelfcast.operators.series import history_days
from shelfcast.settings import LEVEL_HALF_LIFE_DAYS, MIN_TRAINING_ROWS, ModelSettings
from shelfcast.sources import files
from shelfcast.sources.workspace import ensure_checkpoint_dir

# Each tree level runs as a stage, so training tasks should be large enough to amortize scheduling overhead.
_SMALL_TASK_ROWS = 1 << 17
_LARGE_TASK_ROWS = 1 << 22

# Below this row count, scheduling overhead dominates each tree level and packing rows into blocks has no benefit.
_LEAST_ROWS_FOR_BLOCKS = 100_000

_FEATURE_SIGNATURE = {
    "features": list(FEATURES),
    "level_half_life_days": LEVEL_HALF_LIFE_DAYS,
}


class FitResult(NamedTuple):
    """The fitted model, if any, with the row count and latest date of the actual training data."""

    trees: GBTRegressionModel | None = None
    rows: int = 0
    last_date: date | None = None

    def audit(self) -> dict[str, int | date | None]:
        tree_count = self.trees.getNumTrees if self.trees else 0
        return {
            "fitted_rows": self.rows,
            "fitted_max_date": self.last_date,
            "tree_count": tree_count,
        }


def _with_feature_vector(df: DataFrame) -> DataFrame:
    feature_array = expr(f"CAST(array({', '.join(FEATURES)}) AS ARRAY<DOUBLE>)")
    return df.withColumn("features", array_to_vector(feature_array))


def choose_training_task_count(rows: int, default_tasks: int) -> int:
    """Return the number of training tasks for a row count. It changes only when ``rows`` crosses a power of four."""
    rounded_rows = 4 ** math.ceil((rows - 1).bit_length() / 2)
    return max(
        min(rounded_rows // _SMALL_TASK_ROWS, default_tasks),
        rounded_rows // _LARGE_TASK_ROWS,
        2,
    )


def _step_size(learning_rate: float) -> float:
    """Halve the learning rate, because Spark fits every tree after the first to twice the residual."""
    return learning_rate / 2


def _build_regressor(
    settings: ModelSettings, rows: int, binned: BinnedDataset | None = None
) -> GBTRegressor:
    regressor = (
        BlockGBTRegressor(FEATURES, rows, binned)
        if rows >= _LEAST_ROWS_FOR_BLOCKS
        else GBTRegressor()
    )
    return regressor.setParams(
        labelCol=LABEL,
        lossType="squared",
        maxIter=settings.trees,
        stepSize=_step_size(settings.learning_rate),
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_rows_per_leaf,
        subsamplingRate=settings.row_sampling,
        featureSubsetStrategy=str(float(settings.feature_sampling)),
        maxBins=settings.split_candidates,
        seed=settings.seed,
    )


def fit_demand_model(
    features_df: DataFrame, settings: ModelSettings, binned: BinnedDataset | None = None
) -> FitResult:
    """Fit a squared-error ensemble on all rows of ``features_df``. No model is fitted if there are too few rows.

    The input partitioning and row order are used as is, and Spark samples rows by position.
    """
    rows, last_date = features_df.selectExpr("count(*)", "max(sale_date)").first()
    if rows < MIN_TRAINING_ROWS:
        return FitResult(None, rows, last_date)
    ensure_checkpoint_dir(features_df.sparkSession)
    return FitResult(
        _build_regressor(settings, rows, binned).fit(_with_feature_vector(features_df)),
        rows,
        last_date,
    )


def _unix_day_before(origin: date) -> int:
    return (origin - date(1970, 1, 1)).days - 1


class MultiOriginTrainer:
    """Run ``fit_demand_model`` for several origins, each trained on the rows of the same table before that origin.

    Reading and binning a large table costs as much as training many trees, so it is done once for all origins. Each
    fit uses bin edges computed from its own rows and produces the same trees as a standalone fit, up to rounding.
    ``at_once`` is the number of fits that the caller runs concurrently; the cores are divided among them.
    """

    def __init__(
        self,
        features_by_origin: Mapping[date, DataFrame],
        settings: ModelSettings,
        at_once: int = 1,
    ):
        self._frames = features_by_origin
        self._settings = settings
        self._at_once = at_once
        self._sharing = self._large_origins() if len(features_by_origin) > 1 else {}
        self._shared = self._bin() if self._sharing else None

    def _large_origins(self) -> dict[date, int]:
        count_exprs = (
            f"count_if(sale_date < {day(origin)})" for origin in self._frames
        )
        row_counts = zip(
            self._frames,
            self._frames[max(self._frames)].selectExpr(*count_exprs).first(),
        )
        return {
            origin: rows
            for origin, rows in row_counts
            if rows >= _LEAST_ROWS_FOR_BLOCKS
        }

    def _borders(self, origin: date) -> list[np.ndarray]:
        features_df = self._frames[origin].select(*FEATURES)
        settings = self._settings
        return compute_bin_edges(
            features_df, self._sharing[origin], settings.split_candidates, settings.seed
        )

    def _bin(self) -> SharedBinnedBlocks:
        train_df = self._frames[max(self._frames)].selectExpr(
            *FEATURES, "unix_date(sale_date) AS unix_day", LABEL
        )
        bin_edge_jobs = {
            _unix_day_before(origin): partial(self._borders, origin)
            for origin in self._sharing
        }
        return SharedBinnedBlocks(
            train_df, run_named_in_parallel(train_df.sparkSession, bin_edge_jobs)
        )

    def fit(self, origin: date) -> FitResult:
        """Fit the model for one origin. The shared blocks are released after the last fit that needs them."""
        if origin not in self._sharing:
            return fit_demand_model(self._frames[origin], self._settings)
        try:
            binned = self._shared.through(_unix_day_before(origin), self._at_once)
            return fit_demand_model(self._frames[origin], self._settings, binned)
        finally:
            self._sharing.pop(origin, None)
            if not self._sharing:
                self._shared.close()


def predict_one_day_ahead(
    features_df: DataFrame, model: GBTRegressionModel | None
) -> DataFrame:
    """Add a ``prediction`` column, clipped at zero. It is null if there is no model."""
    if model is None:
        return features_df.selectExpr("*", "double(NULL) AS prediction")
    scored = model.transform(_with_feature_vector(features_df))
    return scored.selectExpr(
        *features_df.columns, "greatest(prediction, 0) AS prediction"
    )


def extract_tree_ensemble(model: GBTRegressionModel) -> TreeEnsemble:
    """Convert the fitted trees to arrays that a Python task can evaluate. Their size is bounded by the settings.

    ``toDebugString`` is the only public API that exposes the nodes. It lists them depth first, at full precision.
    """
    nodes: list[tuple[int, float, tuple[int, int], float]] = []

    def add_subtree(matches: Iterator[re.Match[str]], weight: float) -> int:
        match, index = next(matches), len(nodes)
        nodes.append((0, math.inf, (index, index), weight * float(match["leaf"] or 0)))
        if match["feature"]:
            children = add_subtree(matches, weight), add_subtree(matches, weight)
            nodes[index] = (
                int(match["feature"]),
                float(match["threshold"]),
                children,
                0.0,
            )
        return index

    pattern = (
        r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<leaf>\S+)"
    )
    node_matches = re.finditer(pattern, model.toDebugString)
    roots = [add_subtree(node_matches, weight) for weight in model.treeWeights]
    return TreeEnsemble(
        np.array(roots), *map(np.array, zip(*nodes)), depth=model.getMaxDepth()
    )


def predict_by_tree_count(
    features_df: DataFrame, model: GBTRegressionModel, step: int
) -> DataFrame:
    """Return staged predictions: one row per input row and ``tree_count``, in increments of ``step`` trees."""
    ensemble = extract_tree_ensemble(model)
    stages = [
        ensemble._replace(roots=roots)
        for roots in np.split(ensemble.roots, range(step, model.getNumTrees, step))
    ]

    def predict_staged(batch: pd.DataFrame) -> pd.Series:
        cumulative_predictions = np.cumsum(
            [stage(batch.to_numpy(float)) for stage in stages], axis=0
        )
        return pd.Series(list(np.maximum(cumulative_predictions, 0).T))

    predictions = pandas_udf(predict_staged, "array<double>")(struct(*FEATURES))
    return (
        features_df.withColumn("predictions", predictions)
        .selectExpr(
            *features_df.columns, "posexplode(predictions) AS (part, prediction)"
        )
        .selectExpr(
            "* EXCEPT (part)",
            f"least((part + 1) * {step}, {model.getNumTrees}) AS tree_count",
        )
    )


def save_model(
    spark: SparkSession, fit: FitResult, settings: ModelSettings, path: str
) -> None:
    """Save the fitted trees, if any, and a model card with the settings, features and training data statistics."""
    if fit.trees is not None:
        fit.trees.write().session(spark).save(f"{path}/trees")
    card = {
        "fitted": fit.trees is not None,
        "label": LABEL,
        **_FEATURE_SIGNATURE,
        "settings": asdict(settings),
    }
    files.create_json(spark, f"{path}/model.json", card | fit.audit())


def read_model_card(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the model card written by ``save_model``. Raise if it is missing or its feature signature differs."""
    if not files.exists(spark, f"{path}/model.json"):
        raise SavedRunError(f"No model has been saved in {path}")
    card = files.read_json(spark, f"{path}/model.json")
    if any(card.get(name) != value for name, value in _FEATURE_SIGNATURE.items()):
        raise SavedRunError(f"The model in {path} was trained on other features")
    return card


def load_model(spark: SparkSession, path: str) -> GBTRegressionModel | None:
    return (
        GBTRegressionModel.load(f"{path}/trees")
        if read_model_card(spark, path)["fitted"]
        else None
    )


def feature_importance(spark: SparkSession, path: str) -> DataFrame:
    """Return each feature's percentage of the total squared-error reduction from a saved model's splits.

    The first tree reduces the error by its full gain. Later trees are fitted to twice the residual and scaled by the
    step size ``s``, so they reduce it by ``s * (1 - s)`` times their gain. Spark's built-in importances ignore this.
    """
    card = read_model_card(spark, path)
    if not card["fitted"]:
        return empty_table(spark, "feature STRING, importance DOUBLE")
    step_size = _step_size(card["settings"]["learning_rate"])
    splits = (
        spark.read.parquet(f"{path}/trees/data")
        .where("nodeData.leftChild >= 0")
        .selectExpr(
            "nodeData.split.featureIndex AS feature",
            f"nodeData.gain * nodeData.impurityStats[0] * IF(treeID = 0, 1, {double(step_size * (1 - step_size))}) AS removed",
        )
    )
    importance_exprs = ", ".join(
        f"coalesce(try_divide(100 * sum(IF(feature = {index}, removed, 0)), sum(removed)), 0)"
        for index in range(len(FEATURES))
    )
    importances = splits.selectExpr(
        f"map_from_arrays({string_array(FEATURES)}, array({importance_exprs})) AS shares"
    )
    return importances.selectExpr("explode(shares) AS (feature, importance)")


def build_fit_audit(series: DataFrame, fit_kinds: Mapping[date, str]) -> DataFrame:
    """Return the size and end date of the training history available at each origin."""
    map_entries = ", ".join(
        f"{day(origin)}, {string(kind)}" for origin, kind in fit_kinds.items()
    )
    return (
        series.selectExpr(
            "*",
            f"explode(CAST(map({map_entries}) AS MAP<DATE, STRING>)) AS (origin, fit_kind)",
        )
        .selectExpr(
            "origin", "fit_kind", "first_date", f"{history_days('origin')} AS days"
        )
        .groupBy("origin", "fit_kind")
        .agg(
            *exprs(
                "max(IF(days > 0, date_add(first_date, int(days) - 1), NULL)) AS train_max_date",
                "sum(days) AS train_rows",
                "count_if(days > 0) AS train_skus",
                f"sum(greatest(days - {max(LAGS)}, 0)) AS feature_rows",
            )
        )
        .selectExpr("*", f"feature_rows >= {MIN_TRAINING_ROWS} AS model_fitted")
    )
