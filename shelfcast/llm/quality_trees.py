"""A document quality classifier: histogram gradient-boosted trees over text statistics."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from shelfcast.llm.statistics import FEATURE_COLUMNS, collect_labelled_sample


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters and the maximum size of the training sample."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    min_rows_per_leaf: int = 2
    l2_penalty: float = 1.0
    max_training_rows: int = 100_000


class QualityTrees(NamedTuple):
    """Complete binary trees stored as arrays with one row per tree. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A row goes right if its feature value exceeds the threshold. Nodes that do not split have an infinite threshold.
    """

    features: tuple[str, ...]
    prior: float
    split_feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability of each row, traversing all trees at once, level by level."""
        tree_indices = np.arange(len(self.threshold))
        num_internal_nodes = self.threshold.shape[1]
        nodes = np.zeros((len(matrix), len(tree_indices)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                matrix, self.split_feature[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.threshold[tree_indices, nodes])
        return _sigmoid(
            self.prior
            + self.leaf_value[tree_indices, nodes - num_internal_nodes].sum(axis=1)
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return upper bin edges at midpoints between adjacent values: half at quantiles and half at the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.linspace(0, len(values), bins // 2, endpoint=False)[1:]
    )
    gap_indices = np.argsort(-np.diff(distinct), stable=True)[: bins // 2]
    indices = np.union1d(
        quantile_indices[quantile_indices < len(distinct) - 1], gap_indices
    )
    return np.pad(
        (distinct[indices] + distinct[indices + 1]) / 2,
        (0, bins - len(indices)),
        constant_values=np.inf,
    )


def _grow_tree(
    binned: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree and return each internal node's split feature and split bin, and each sample's leaf.

    The split bin is the last bin that goes left. ``binned`` has one row per feature.
    """
    rows = np.arange(len(gradient))
    node = np.zeros(len(gradient), np.intp)
    features, split_bins = [], []

    def node_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.l2_penalty)

    for level in range(settings.depth):
        num_nodes = 1 << level
        bin_indices = node * settings.bins + binned
        histograms = np.array(
            [
                [
                    np.bincount(row, weights, num_nodes * settings.bins)
                    for row in bin_indices
                ]
                for weights in (gradient, hessian, None)
            ]
        )
        left = (
            histograms.reshape(3, -1, num_nodes, settings.bins)
            .transpose(0, 2, 1, 3)
            .cumsum(axis=3)
        )
        total = left[..., -1:]
        right = total - left
        is_valid_split = np.minimum(left[2], right[2]) >= settings.min_rows_per_leaf
        gain = np.where(
            is_valid_split, node_score(left) + node_score(right) - node_score(total), 0
        ).reshape(num_nodes, -1)
        feature, split_bin = np.divmod(gain.argmax(axis=1), settings.bins)
        split_bin[gain.max(axis=1) <= 0] = settings.bins - 1
        node = 2 * node + (binned[feature[node], rows] > split_bin[node])
        features.append(feature)
        split_bins.append(split_bin)
    return np.concatenate(features), np.concatenate(split_bins), node


def fit_boosted_trees(
    matrix: np.ndarray,
    is_good: np.ndarray,
    features: Sequence[str],
    settings: BoostingSettings,
) -> QualityTrees:
    """Fit trees with Newton steps on the logistic loss, choosing each split from histograms of binned features."""
    edges = np.array([_compute_bin_edges(column, settings.bins) for column in matrix.T])
    binned = np.array(
        [
            np.searchsorted(upper_edges, column)
            for upper_edges, column in zip(edges, matrix.T)
        ]
    )
    prior = float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1)))
    log_odds, trees = np.full(len(matrix), prior), []
    for _ in range(settings.trees):
        probability = _sigmoid(log_odds)
        gradient, hessian = is_good - probability, probability * (1 - probability)
        feature, split_bin, leaf = _grow_tree(binned, gradient, hessian, settings)
        gradient_sum, hessian_sum = (
            np.bincount(leaf, weights, 1 << settings.depth)
            for weights in (gradient, hessian)
        )
        leaf_value = (
            settings.learning_rate * gradient_sum / (hessian_sum + settings.l2_penalty)
        )
        log_odds += leaf_value[leaf]
        trees.append((feature, edges[feature, split_bin], leaf_value))
    return QualityTrees(tuple(features), prior, *map(np.array, zip(*trees)))


def fit_quality_trees(
    statistics: DataFrame,
    labels: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    features: Sequence[str] = FEATURE_COLUMNS,
) -> QualityTrees:
    """Fit ``labels.quality`` on at most ``settings.max_training_rows`` documents; see ``collect_labelled_sample``.

    Ties between splits are broken by the first feature, then the lowest threshold. Without labels every score is 0.5.
    """
    return fit_boosted_trees(
        *collect_labelled_sample(
            statistics, labels, features, settings.max_training_rows
        ),
        features,
        settings,
    )


def with_quality_score(statistics: DataFrame, model: QualityTrees) -> DataFrame:
    """Add ``score``, the probability of quality 1. Empty texts are also scored, and null features are treated as 0."""

    @arrow_udf("double")
    def predict_probability(*columns: pa.Array) -> pa.Array:
        return pa.array(
            model.probabilities(
                np.column_stack([column.fill_null(0) for column in columns])
            )
        )

    return statistics.withColumn(
        "score",
        predict_probability(*(col(name).cast("double") for name in model.features)),
    )
