"""Tests for vectorized tree ensemble prediction, using synthetic trees."""

import math
import tracemalloc

import numpy as np
import pytest

from shelfcast.operators.features import FEATURES
from shelfcast.operators.rollout import TreeEnsemble


def make_random_trees(num_trees, depth):
    rng, nodes = np.random.default_rng(0), []

    def build_subtree(remaining_depth):
        index = len(nodes)
        nodes.append((0, math.inf, (index, index), rng.normal()))
        if remaining_depth and rng.random() < 0.9:
            children = build_subtree(remaining_depth - 1), build_subtree(
                remaining_depth - 1
            )
            nodes[index] = (
                rng.integers(len(FEATURES)),
                float(rng.integers(-50, 50)),
                children,
                0.0,
            )
        return index

    roots = [build_subtree(depth) for _ in range(num_trees)]
    return TreeEnsemble(np.array(roots), *map(np.array, zip(*nodes)), depth=depth)


def make_random_rows(num_rows):
    return (
        np.random.default_rng(1)
        .integers(-50, 50, (num_rows, len(FEATURES)))
        .astype(float)
    )


def traverse_tree(ensemble, row, node):
    for _ in range(ensemble.depth):
        node = ensemble.children[
            node, int(row[ensemble.feature[node]] > ensemble.threshold[node])
        ]
    return ensemble.value[node]


@pytest.mark.parametrize(
    ("count", "depth", "rows"), [(3, 0, 5), (30, 5, 0), (600, 5, 200), (9, 10, 200)]
)
def test_vectorized_predictions_match_per_row_tree_traversal(count, depth, rows):
    ensemble = make_random_trees(count, depth)
    features = make_random_rows(rows)
    features[::7, 0] = math.nan
    expected = [
        np.sum([traverse_tree(ensemble, row, root) for root in ensemble.roots])
        for row in features
    ]
    assert ensemble(features).tolist() == expected


def test_large_ensemble_does_not_materialize_row_by_tree_matrix():
    ensemble = make_random_trees(600, 5)
    features = make_random_rows(10_000)
    tracemalloc.start()
    try:
        ensemble(features)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 600 * 10_000 * features.itemsize / 2
