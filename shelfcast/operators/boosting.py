"""Histogram-based gradient boosting for squared error, over rows that are binned once and cached in columnar blocks.

Spark ML caches several objects per training row, and at every tree level traverses the tree from the root for each row
to update the histograms. Here a row is stored as one byte per feature plus its residual. Each level is still one Spark
job over all blocks, but it only aggregates the smaller child of each split and derives the sibling by histogram
subtraction.
"""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import histograms
from shelfcast.sources.files import OwnedDirectory
from shelfcast.sources.workspace import create_scratch_directory

_MAX_ROWS_PER_TASK = 1 << 23
_MAX_DRIVER_RESULTS = 64

# Caching updated residuals costs about as much as applying one extra tree in every pass of the next tree.
_CACHE_INTERVAL_TREES = 2
_CACHINGS_PER_CHECKPOINT = 20

# Relative tolerance. Smaller differences are treated as floating-point error caused by summation order.
_EPSILON = 1e-10

# Spark ML's tree persistence format, pinned to a version that later releases can still read.
_MODEL_FORMAT_VERSION = "4.1.0"
_NODE_SCHEMA = """treeID INT, nodeData STRUCT<
    id: INT, prediction: DOUBLE, impurity: DOUBLE, impurityStats: ARRAY<DOUBLE>, rawCount: BIGINT, gain: DOUBLE,
    leftChild: INT, rightChild: INT,
    split: STRUCT<featureIndex: INT, leftCategoriesOrThreshold: ARRAY<DOUBLE>, numCategories: INT>>"""


class BinnedDataset(NamedTuple):
    """The binned training blocks for one fit, with each feature's bin edges and the number of concurrent fits."""

    borders: list[np.ndarray]
    blocks: RDD
    side_by_side: int = 1


@dataclass
class _Tree:
    """A tree's splits, split gains and per-node residual totals.

    Node IDs and totals follow ``histograms``: the real part is the residual sum and the imaginary part the row count.
    """

    splits: list[tuple[int, int, int]] = field(default_factory=list)
    gains: list[float] = field(default_factory=list)
    totals: list[complex] = field(default_factory=list)

    @property
    def means(self) -> np.ndarray:
        return np.real(self.totals) / np.maximum(np.imag(self.totals), 1)


class _Residuals:
    """Cached residual blocks and the trees not yet subtracted from them. Periodic checkpoints truncate the lineage."""

    def __init__(self, spark: SparkSession, blocks: RDD):
        self._spark = spark
        self._tasks = blocks.getNumPartitions()
        self._cached = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
        self._cachings = 0
        self._pending: list[tuple[histograms.Splits, np.ndarray]] = []
        self._checkpoints: list[OwnedDirectory] = []

    def summed(self, aggregate_fn: partial) -> np.ndarray:
        apply_pending_trees = partial(histograms.after_trees, self._pending)

        def aggregate_partition(
            blocks: Iterable[histograms.Block],
        ) -> Iterator[np.ndarray]:
            histograms.freeze_worker_gc()
            return aggregate_fn(map(apply_pending_trees, blocks))

        partials = self._cached[-1].mapPartitions(aggregate_partition)
        total = (
            sum(partials.collect())
            if self._tasks <= _MAX_DRIVER_RESULTS
            else partials.treeReduce(operator.add)
        )
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        return total

    def subtract(self, splits: histograms.Splits, node_values: np.ndarray) -> None:
        self._pending.append((splits, node_values))
        if len(self._pending) < _CACHE_INTERVAL_TREES:
            return
        blocks = self._cached[-1].map(partial(histograms.after_trees, self._pending))
        self._pending, self._cachings = [], self._cachings + 1
        if self._cachings % _CACHINGS_PER_CHECKPOINT == 0:
            blocks = self._written(blocks)
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))

    def _written(self, blocks: RDD) -> RDD:
        self._checkpoints.append(
            checkpoint_dir := create_scratch_directory(self._spark, "residuals")
        )
        blocks.saveAsPickleFile(f"{checkpoint_dir.path}/blocks", batchSize=1)
        while len(self._checkpoints) > 1:
            self._checkpoints.pop(0).remove()
        reloaded = blocks.context.pickleFile(f"{checkpoint_dir.path}/blocks", 1)
        return (
            reloaded.coalesce(self._tasks)
            if reloaded.getNumPartitions() > self._tasks
            else reloaded
        )

    def close(self) -> None:
        for blocks in self._cached:
            blocks.unpersist()
        for checkpoint_dir in self._checkpoints:
            checkpoint_dir.remove()


def _cast_to_double(rows: DataFrame) -> DataFrame:
    return rows.select(
        *(rows[name].cast("double").alias(name) for name in rows.columns)
    )


def compute_bin_edges(
    features: DataFrame, rows: int, bins: int, seed: int
) -> list[np.ndarray]:
    """Compute each feature's candidate split thresholds. They match Spark ML's because the same rows are sampled."""
    spark = features.sparkSession
    features = _cast_to_double(features)
    bins = min(bins, rows)
    fraction = min(max(bins * bins, 10_000) / rows, 1.0)
    if fraction < 1:
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = features._jdf.javaRDD().sample(False, fraction, sample_seed)
        features = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, features._jdf.schema()),
            spark,
        )
    find_thresholds = partial(
        histograms.thresholds, expected_rows=fraction * rows, bins=bins
    )

    def compute_feature_edges(sample: pa.Table) -> pa.Table:
        borders = pa.array(
            [find_thresholds(sample["value"].to_numpy())], pa.list_(pa.float64())
        )
        return pa.table({"feature": sample["feature"][:1], "borders": borders})

    values = features.selectExpr("posexplode(array(*)) AS (feature, value)")
    edge_rows = (
        values.groupBy("feature")
        .applyInArrow(compute_feature_edges, "feature INT, borders ARRAY<DOUBLE>")
        .collect()
    )
    return [np.array(borders, float) for _, borders in sorted(edge_rows)]


def _binned(rows: DataFrame, borders: list[np.ndarray]) -> BinnedDataset:
    packed = _cast_to_double(rows).mapInArrow(
        partial(histograms.packed, borders), histograms.BLOCK_SCHEMA
    )
    return BinnedDataset(borders, packed.rdd.map(partial(histograms.unpacked, borders)))


class SharedBinnedBlocks:
    """Training rows shared by several fits, read once and binned by the union of their bin edges.

    Each row holds the features, a time and the label. ``borders`` maps each fit's inclusive cutoff time to its edges.
    """

    def __init__(self, rows: DataFrame, borders: Mapping[int, list[np.ndarray]]):
        self._borders = borders
        self._last_times = sorted(borders)
        self._fine = [
            np.unique(np.concatenate(feature_edges))
            for feature_edges in zip(*borders.values())
        ]
        self._blocks = _binned(
            rows, [*self._fine, np.array(self._last_times, float)]
        ).blocks
        # Materialize now so concurrent fits don't each compute the blocks. DISK_ONLY leaves memory for per-fit caches.
        self._blocks.persist(StorageLevel.DISK_ONLY).count()

    def through(self, cutoff_time: int, at_once: int = 1) -> BinnedDataset:
        """Return the dataset for the fit ending at ``cutoff_time``. Up to ``at_once`` fits run concurrently."""
        borders = self._borders[cutoff_time]
        last_bin = self._last_times.index(cutoff_time)
        blocks = self._blocks.mapPartitions(
            partial(histograms.narrowed, self._fine, borders, last_bin)
        )
        num_batches = math.ceil(len(self._borders) / at_once)
        return BinnedDataset(borders, blocks, len(self._borders) // num_batches)

    def close(self) -> None:
        self._blocks.unpersist()


def _find_best_split(
    histogram: np.ndarray, features: np.ndarray, min_rows: int
) -> tuple[int, int, float] | None:
    """Return (feature, last left bin, gain) for the largest variance reduction, or None. Ties go to the first split."""
    left = histogram[features].cumsum(axis=1)
    right = left[:, -1:] - left
    left_mean, right_mean = (
        side.real / np.maximum(side.imag, 1) for side in (left, right)
    )
    mean_diff = left_mean - right_mean
    valid_mask = (np.minimum(left.imag, right.imag) >= min_rows) & (
        abs(mean_diff) > _EPSILON * abs(left_mean)
    )
    if not valid_mask.any():
        return None
    gains = np.where(
        valid_mask, left.imag * right.imag * (mean_diff / left[0, -1].imag) ** 2, -1
    )
    feature_idx, split_bin = np.unravel_index(
        np.argmax(gains >= gains.max() * (1 - _EPSILON)), gains.shape
    )
    return (
        int(features[feature_idx]),
        int(split_bin),
        float(gains[feature_idx, split_bin]),
    )


def _serialize_nodes(
    tree: _Tree, borders: Sequence[np.ndarray], scale: int
) -> list[tuple]:
    """Serialize a tree's nodes, scaling residuals by ``scale``. Impurities are NaN as sums of squares aren't kept."""
    internal_nodes = {
        node: (
            gain * scale**2,
            2 * index + 1,
            2 * index + 2,
            (feature, [float(borders[feature][split_bin])], -1),
        )
        for index, ((node, feature, split_bin), gain) in enumerate(
            zip(tree.splits, tree.gains)
        )
    }
    return [
        (
            node,
            scale * mean,
            math.nan,
            [total.imag, scale * total.real, math.nan],
            int(total.imag),
        )
        + internal_nodes.get(node, (-1.0, -1, -1, (-1, [], -1)))
        for node, (total, mean) in enumerate(zip(tree.totals, tree.means.tolist()))
    ]


class BlockGBTRegressor(GBTRegressor):
    """A squared-error ``GBTRegressor`` that trains on the unassembled feature ``columns``. ``rows`` is the row count.

    Without row or feature subsampling it grows the same trees as Spark ML, except for tie-breaking between splits of
    equal gain. With subsampling it uses the same rates but its own random number generator. If ``binned`` is provided,
    the input is not read again.
    """

    def __init__(
        self, columns: Sequence[str], rows: int, binned: BinnedDataset | None = None
    ):
        super().__init__()
        self._columns = list(columns)
        self._rows = rows
        self._given = binned

    def _bin(self, dataset: DataFrame) -> BinnedDataset:
        borders = compute_bin_edges(
            dataset.select(*self._columns),
            self._rows,
            self.getMaxBins(),
            self.getSeed(),
        )
        return _binned(dataset.select(*self._columns, self.getLabelCol()), borders)

    def _fit(self, dataset: DataFrame) -> GBTRegressionModel:
        spark = dataset.sparkSession
        borders, blocks, concurrent_fits = self._given or self._bin(dataset)
        # Task startup costs as much as a pass over a million rows, so each fit uses only its share of the cores.
        cores = max(
            math.ceil(spark.sparkContext.defaultParallelism / concurrent_fits), 2
        )
        blocks = blocks.coalesce(
            cores * math.ceil(self._rows / _MAX_ROWS_PER_TASK / cores)
        )
        rng = np.random.default_rng(self.getSeed() % 2**64)
        trees = []
        with closing(_Residuals(spark, blocks)) as residuals:
            for iteration in range(self.getMaxIter()):
                if trees:
                    learning_rate = 2 * self.getStepSize() if iteration > 1 else 1
                    residuals.subtract(
                        trees[-1].splits, learning_rate * trees[-1].means
                    )
                trees.append(
                    self._grow(residuals, [len(edges) + 1 for edges in borders], rng)
                )
        return self._as_model(spark, trees, borders)

    def _grow(
        self, residuals: _Residuals, sizes: list[int], rng: np.random.Generator
    ) -> _Tree:
        """Grow one tree, making one pass over the blocks per level."""
        tree = _Tree()
        seed = int(rng.integers(2**63))
        subsample_rate = self.getSubsamplingRate()
        features_per_node = math.ceil(
            float(self.getFeatureSubsetStrategy()) * len(sizes)
        )

        def compute_histograms(nodes: list[int]) -> dict[int, np.ndarray]:
            sums = residuals.summed(
                partial(
                    histograms.node_histograms,
                    tree.splits,
                    nodes,
                    sizes,
                    subsample_rate,
                    seed,
                )
            )
            return dict(zip(nodes, sums.swapaxes(0, 1)))

        level_hists = compute_histograms([0])
        tree.totals.append(complex(level_hists[0][0].sum()))
        for depth in range(1, self.getMaxDepth() + 1):
            level_splits = []
            for node, histogram in sorted(level_hists.items()):
                features = np.sort(rng.permutation(len(sizes))[:features_per_node])
                if best_split := _find_best_split(
                    histogram, features, self.getMinInstancesPerNode()
                ):
                    feature, split_bin, gain = best_split
                    children = len(tree.totals), len(tree.totals) + 1
                    tree.splits.append((node, feature, split_bin))
                    tree.gains.append(gain)
                    tree.totals += [
                        complex(side.sum())
                        for side in np.split(histogram[feature], [split_bin + 1])
                    ]
                    level_splits.append(
                        (
                            histogram,
                            *sorted(
                                children, key=lambda child: tree.totals[child].imag
                            ),
                        )
                    )
            if not level_splits or depth == self.getMaxDepth():
                break
            level_hists = compute_histograms(
                [smaller_child for _, smaller_child, _ in level_splits]
            )
            for parent_hist, smaller_child, larger_child in level_splits:
                sibling_hist = parent_hist - level_hists[smaller_child]
                level_hists[larger_child] = np.where(
                    sibling_hist.imag > 0, sibling_hist, 0
                )
        return tree

    def _as_model(
        self, spark: SparkSession, trees: list[_Tree], borders: list[np.ndarray]
    ) -> GBTRegressionModel:
        """Save the trees in Spark ML's format and load them back, the only way it accepts externally built trees."""

        def build_metadata(
            class_name: str, params: Sequence[str], **extra_fields: int
        ) -> str:
            header = {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "sparkVersion": _MODEL_FORMAT_VERSION,
            }
            param_maps = {
                "paramMap": {name: self.getOrDefault(name) for name in params},
                "defaultParamMap": {},
            }
            return json.dumps(
                {
                    **header,
                    "timestamp": 0,
                    "uid": self.uid,
                    **param_maps,
                    **extra_fields,
                }
            )

        param_names = [
            "impurity",
            *(param.name for param in self.params if self.isSet(param)),
        ]
        model_metadata = build_metadata(
            "GBTRegressionModel",
            param_names,
            numFeatures=len(borders),
            numTrees=len(trees),
        )
        tree_metadata = build_metadata(
            "DecisionTreeRegressionModel",
            ["maxDepth", "maxBins", "minInstancesPerNode"],
        )
        weights = [
            (tree_id, tree_metadata, self.getStepSize() if tree_id else 1.0)
            for tree_id in range(len(trees))
        ]
        nodes = [
            (i, node)
            for i, tree in enumerate(trees)
            for node in _serialize_nodes(tree, borders, 2 if i else 1)
        ]
        model_dir = create_scratch_directory(spark, "trees")
        try:
            for name, file_format, rows, schema in (
                ("metadata", "text", [(model_metadata,)], "value STRING"),
                (
                    "treesMetadata",
                    "parquet",
                    weights,
                    "treeID INT, metadata STRING, weights DOUBLE",
                ),
                ("data", "parquet", nodes, _NODE_SCHEMA),
            ):
                df = spark.createDataFrame(
                    spark.sparkContext.parallelize(rows, 1), schema
                )
                df.write.save(f"{model_dir.path}/{name}", file_format)
            return GBTRegressionModel.read().session(spark).load(model_dir.path)
        finally:
            model_dir.remove()
