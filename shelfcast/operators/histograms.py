"""Executor-side binning and histogram aggregation for gradient-boosted tree training.

A block is a tuple of a seed, a feature-by-row matrix of bin indices, and the row residuals. A tree is represented by
its splits and node values. A split is ``(node, feature, last bin of the left child)``, and its two children are
assigned the next available node IDs.
"""

from __future__ import annotations

import gc
import math
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Block = tuple[int, np.ndarray, np.ndarray]
Splits = Sequence[tuple[int, int, int]]

BLOCK_SCHEMA = "bins BINARY, labels BINARY"

# Large enough to amortize NumPy call overhead, and small enough to fit in the CPU cache.
_BLOCK_ROWS = 60_000

# Lookup grid for binning. The magnitude limit keeps its range finite; values beyond it map to the outermost cells.
_GRID_CELLS = 1 << 16
_GRID_MAX_MAGNITUDE = 1e300

# Features with few bins are aggregated in a joint histogram with at most this many cells per node.
_MAX_JOINT_CELLS = 1024

# Garbage collection over this many objects takes a few milliseconds.
_MAX_GC_TRACKED_OBJECTS = 20_000


def freeze_worker_gc() -> None:
    """Exclude the objects already loaded by a Python worker, mostly modules, from garbage collection.

    Workers run a collection after every task. With pandas loaded, that takes longer than computing a tree level.
    """
    if len(gc.get_objects()) > _MAX_GC_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()


def thresholds(values: np.ndarray, expected_rows: float, bins: int) -> np.ndarray:
    """Return midpoint thresholds that split a feature sample into at most ``bins`` bins of roughly equal weight.

    As in Spark ML, the weight of zero is the expected sample size minus the number of nonzero values.
    """
    distinct, counts = np.unique(values[values != 0], return_counts=True)
    if (zero_count := expected_rows - counts.sum()) > 1e-6:
        zero_index = np.searchsorted(distinct, 0)
        distinct = np.insert(distinct, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= bins:
        return midpoints
    cumulative_counts = np.cumsum(counts).tolist()
    target = expected_rows / bins
    split_indices = []
    for index, (current_count, next_count) in enumerate(
        zip(cumulative_counts, cumulative_counts[1:])
    ):
        if abs(current_count - target) < abs(next_count - target):
            split_indices.append(index)
            target += expected_rows / bins
    return midpoints[split_indices]


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= _BLOCK_ROWS:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, _BLOCK_ROWS)
            buffer = table.slice(_BLOCK_ROWS).to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _bin_dtype(borders: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, borders)))


def _make_bin_finder(borders: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a grid lookup equivalent to ``np.searchsorted``. Only values in a cell with a bin edge need a search."""
    low, high = np.clip(
        [borders.min(initial=0) - 1, borders.max(initial=0) + 1],
        -_GRID_MAX_MAGNITUDE,
        _GRID_MAX_MAGNITUDE,
    )

    def find_cells(values: np.ndarray) -> np.ndarray:
        return (
            (np.clip(values, low, high) - low) * (_GRID_CELLS / (high - low))
        ).astype(np.intp)

    edge_counts = np.bincount(find_cells(borders), minlength=_GRID_CELLS + 1)
    bin_lookup = np.where(edge_counts, -1, np.cumsum(edge_counts)).astype(
        np.min_scalar_type(-1 - len(borders))
    )

    def find_bins(values: np.ndarray) -> np.ndarray:
        bin_indices = bin_lookup.take(find_cells(values))
        unresolved = np.flatnonzero(bin_indices < 0)
        bin_indices[unresolved] = np.searchsorted(borders, values[unresolved])
        return bin_indices

    return find_bins


def packed(
    borders: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin and serialize rows into one ``BLOCK_SCHEMA`` row per block. The last input column is the label."""
    bin_finders = list(map(_make_bin_finder, borders))
    for table in _coalesce_batches(batches):
        *features, labels = columns = [column.to_numpy() for column in table.columns]
        if not all(np.isfinite(column).all() for column in columns):
            raise ValueError("Features and labels must be finite and not null")
        bins = np.array(
            [find_bins(values) for find_bins, values in zip(bin_finders, features)],
            _bin_dtype(borders),
        )
        yield pa.record_batch({"bins": [bins.tobytes()], "labels": [labels.tobytes()]})


def unpacked(borders: Sequence[np.ndarray], row: tuple[bytes, bytes]) -> Block:
    bins, labels = row
    return (
        zlib.crc32(bins),
        np.frombuffer(bins, _bin_dtype(borders)).reshape(len(borders), -1),
        np.frombuffer(labels),
    )


def narrowed(
    fine: Sequence[np.ndarray],
    borders: Sequence[np.ndarray],
    last_bin: int,
    blocks: Iterable[Block],
) -> Iterator[Block]:
    """Filter and rebin shared blocks for one fit, giving the same blocks as packing its rows directly.

    The shared blocks use the ``fine`` bin edges, a superset of ``borders``, and have one extra feature. Only rows
    whose bin for that feature is at most ``last_bin`` are kept.
    """
    bin_maps = [
        np.searchsorted(edges, [*fine_edges, np.inf]).astype(_bin_dtype(borders))
        for edges, fine_edges in zip(borders, fine)
    ]

    def filter_and_rebin(block: Block) -> pa.RecordBatch:
        _, bins, labels = block
        mask = bins[-1] <= last_bin
        columns = {
            str(feature): bin_map.take(bins[feature][mask])
            for feature, bin_map in enumerate(bin_maps)
        }
        return pa.record_batch({**columns, "label": labels[mask]})

    for table in _coalesce_batches(map(filter_and_rebin, blocks)):
        *bins, labels = (column.to_numpy() for column in table.columns)
        yield unpacked(borders, (np.array(bins).tobytes(), labels.tobytes()))


def _assign_leaves(bins: np.ndarray, splits: Splits) -> np.ndarray:
    """Return each row's leaf ID. Scanning all rows for each split is faster than selecting only that node's rows."""
    leaf_ids = np.zeros(bins.shape[1], np.min_scalar_type(2 * len(splits)))
    for index, (node, feature, last_left_bin) in enumerate(splits):
        child_offset = (bins[feature] > last_left_bin).view(
            np.uint8
        ) + leaf_ids.dtype.type(2 * index + 1 - node)
        child_offset *= (leaf_ids == node).view(np.uint8)
        leaf_ids += child_offset
    return leaf_ids


def after_trees(trees: Sequence[tuple[Splits, np.ndarray]], block: Block) -> Block:
    """Return the block with the trees' predictions subtracted from its residuals."""
    seed, bins, residuals = block
    for splits, values in trees:
        residuals = residuals - values.take(_assign_leaves(bins, splits))
    return seed, bins, residuals


def _group_features(sizes: Sequence[int]) -> list[list[int]]:
    groups: list[list[int]] = []
    for feature in sorted(range(len(sizes)), key=sizes.__getitem__):
        if (
            not groups
            or math.prod(sizes[member] for member in [*groups[-1], feature])
            > _MAX_JOINT_CELLS
        ):
            groups.append([])
        groups[-1].append(feature)
    return groups


def _compute_joint_bins(
    bins: np.ndarray, sizes: Sequence[int], group: Sequence[int]
) -> np.ndarray:
    joint_bins = bins[group[0]]
    for feature in group[1:]:
        joint_bins = joint_bins * np.uint16(sizes[feature]) + bins[feature]
    return joint_bins


def node_histograms(
    splits: Splits,
    nodes: Sequence[int],
    sizes: Sequence[int],
    share: float,
    tree_seed: int,
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Aggregate all blocks into one histogram array indexed by feature, node and bin, sampling rows at rate ``share``.

    Each cell stores the residual sum in its real part and the row count in its imaginary part, so one addition
    updates both. ``sizes`` holds the number of bins per feature. Features with few bins are accumulated in a joint
    histogram, which is marginalized per feature at the end.
    """
    groups = _group_features(sizes)
    shapes = [[sizes[feature] for feature in group] for group in groups]
    cells_per_node = max(map(math.prod, shapes))
    group_histograms = np.zeros((len(groups), len(nodes) * cells_per_node), complex)
    for seed, bins, residuals in blocks:
        sample_mask = np.ones(len(residuals), bool)
        if share < 1:
            sample_mask = (
                np.random.default_rng([tree_seed, seed]).random(
                    len(residuals), np.float32
                )
                < share
            )
        leaf_ids = _assign_leaves(bins, splits)
        rows_by_node = [
            np.flatnonzero((leaf_ids == node) & sample_mask) for node in nodes
        ]
        rows = np.concatenate(rows_by_node)
        node_offsets = np.repeat(
            np.arange(len(nodes)) * cells_per_node, list(map(len, rows_by_node))
        )
        row_stats = residuals.take(rows) + 1j
        for histogram, group in zip(group_histograms, groups):
            joint_bins = _compute_joint_bins(bins, sizes, group)
            np.add.at(
                histogram,
                (
                    node_offsets + joint_bins.take(rows)
                    if splits or share < 1
                    else joint_bins.astype(np.intp)
                ),
                row_stats,
            )
    feature_histograms = np.zeros((len(sizes), len(nodes), max(sizes)), complex)
    for histogram, group, shape in zip(group_histograms, groups, shapes):
        joint = histogram.reshape(len(nodes), cells_per_node)[:, : math.prod(shape)]
        for axis, (feature, size) in enumerate(zip(group, shape)):
            feature_histograms[feature, :, :size] = joint.reshape(
                len(nodes), math.prod(shape[:axis]), size, -1
            ).sum((1, 3))
    yield feature_histograms
