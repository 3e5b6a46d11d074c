"""Search the shingles of a batch of texts for benchmark items within a single task.

A window has the same size as the item, unless the whole text is shorter. Candidates are generated from SimHash
fingerprints or an inverted index, and each is verified by its exact weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfcast.llm.ragged import reduce_lists, range_union_indices
from shelfcast.llm.shingle_index import ShingleIndex
from shelfcast.llm.simhash import SimHashParams, fingerprints, within_radius

# These batch sizes bound the working arrays of each step, regardless of text length or benchmark size.
_ITEM_BATCH_SIZE = 256
_WINDOW_BATCH_SIZE = 1 << 15

_SLOT_BITS = 22
_TOLERANCE = 1e-6

# Verification uses fixed-point weights with this scale, so that identical windows get identical similarities.
_WEIGHT_SCALE = 1 << 32

Candidates = Iterator[tuple[int, np.ndarray, np.ndarray]]


class BenchmarkItems(NamedTuple):
    """Benchmark items sorted by ascending length, stored as weighted shingles of ``width`` words."""

    width: int
    item_ids: list[int | None]
    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def similarities(
        self, item: int, shingles: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return each window's weighted multiset Jaccard similarity to an item. Shingles not in the item have weight 1.

        Window starts and ends must be in ascending order. If the item contains a shingle ``n`` times, an occurrence
        counts towards the intersection for the windows that contain it but not its ``n``-th previous occurrence. Those
        windows are contiguous, so the cost does not grow with the window size.
        """
        span = slice(self.offsets[item], self.offsets[item + 1])
        distinct, first_indices, counts = np.unique(
            self.shingles[span], return_index=True, return_counts=True
        )
        weights = np.rint(self.weights[span][first_indices] * _WEIGHT_SCALE).astype(
            np.int64
        )
        positions = range_union_indices(starts, ends := starts + sizes)
        codes = distinct[:-1].searchsorted(shingles[positions])
        hits = np.sort(
            (codes << 32 | positions)[distinct[codes] == shingles[positions]]
        )
        codes, positions = hits >> 32, hits & 0xFFFFFFFF
        prev = np.arange(len(hits)) - counts[codes]
        prev_pos = np.where(
            (prev >= 0) & (codes.take(prev, mode="clip") == codes),
            positions.take(prev, mode="clip"),
            -1,
        )
        entry_windows = ends.searchsorted(positions, "right")
        exit_windows = starts.searchsorted(positions, "right")

        def sum_per_window(values: np.ndarray, first_windows: np.ndarray) -> np.ndarray:
            deltas = np.zeros(len(starts) + 1, np.int64)
            np.add.at(deltas, first_windows, values)
            np.subtract.at(deltas, exit_windows, values)
            return np.cumsum(deltas[:-1])

        intersection = sum_per_window(
            weights[codes],
            np.maximum(entry_windows, starts.searchsorted(prev_pos, "right")),
        )
        window_weights = sizes * _WEIGHT_SCALE + sum_per_window(
            weights[codes] - _WEIGHT_SCALE, entry_windows
        )
        return intersection / (weights @ counts + window_weights - intersection)


class FingerprintSearch:
    """Generate candidate window-item pairs whose SimHash fingerprints are within a Hamming radius.

    A window is pruned before fingerprinting only if it could not reach the threshold even if a single item contained
    every shingle it shares with the whole benchmark. This prefilter introduces no false negatives.
    """

    def __init__(self, items: BenchmarkItems, threshold: float, recall: float):
        self._threshold = threshold
        self._design = SimHashParams.reaching(threshold, recall)
        self._sizes = np.diff(items.offsets)
        self._needed = (
            threshold * reduce_lists(items.weights, items.offsets) - _TOLERANCE
        )
        self._known, first_indices = np.unique(items.shingles, return_index=True)
        self._weights = items.weights[first_indices]
        self._used_slots = np.zeros(1 << _SLOT_BITS, bool)
        self._used_slots[self._known >> 64 - _SLOT_BITS] = True
        self._blocks = [
            slice(start, start + _ITEM_BATCH_SIZE)
            for start in range(0, len(self._sizes), _ITEM_BATCH_SIZE)
        ]
        starts = items.offsets[:-1]
        count = self._design.fingerprints
        self._prints = [
            fingerprints(
                items.shingles, items.weights, starts[block], self._sizes[block], count
            )
            for block in self._blocks
        ]

    def _weights_of(self, shingles: np.ndarray) -> np.ndarray:
        """Look up each shingle's weight in the benchmark, returning 0 if it is absent."""
        weights = np.zeros(len(shingles))
        positions = np.flatnonzero(self._used_slots.take(shingles >> 64 - _SLOT_BITS))
        indices = self._known[:-1].searchsorted(shingles[positions])
        weights[positions] = self._weights[indices] * (
            self._known[indices] == shingles[positions]
        )
        return weights

    def _windows(
        self, block: slice, cum_scores: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of windows that may match a block of items, as rows of starts, sizes and whole-text flags."""
        sizes = self._sizes[block]
        min_scores = self._needed[block]
        lengths = np.diff(offsets)
        short_docs = np.flatnonzero(
            (lengths > 0)
            & (lengths <= sizes[-1])
            & (np.diff(cum_scores[offsets]) >= min_scores.min())
        )
        pending = np.stack(
            [offsets[short_docs], lengths[short_docs], np.ones_like(short_docs)]
        )
        for size in np.unique(sizes[sizes < lengths.max(initial=0)]):
            starts = np.flatnonzero(
                cum_scores[size:] - cum_scores[:-size]
                >= min_scores[sizes == size].min()
            )
            docs = offsets.searchsorted(starts, "right") - 1
            starts = starts[
                (starts + size <= offsets[docs + 1]) & (lengths[docs] > size)
            ]
            pending = np.hstack(
                [pending, np.stack(np.broadcast_arrays(starts, size, 0))]
            )
            while pending.shape[1] > _WINDOW_BATCH_SIZE:
                batch, pending = np.hsplit(pending, [_WINDOW_BATCH_SIZE])
                yield batch
        if pending.size:
            yield pending

    def candidates(self, shingles: np.ndarray, offsets: np.ndarray) -> Candidates:
        weights = self._weights_of(shingles)
        # A benchmark shingle adds at most its weight to the intersection, and any other shingle adds 1 to the union.
        cum_scores = np.append(
            0, np.cumsum(np.where(weights > 0, weights, -self._threshold))
        )
        weights[weights == 0] = 1
        for block, item_fingerprints in zip(self._blocks, self._prints):
            for starts, sizes, is_whole_text in self._windows(
                block, cum_scores, offsets
            ):
                window_fingerprints = fingerprints(
                    shingles, weights, starts, sizes, self._design.fingerprints
                )
                in_radius = within_radius(
                    item_fingerprints, window_fingerprints, self._design.radius
                )
                for item in np.flatnonzero(in_radius.any(axis=1)):
                    hits = np.flatnonzero(in_radius[item])
                    item_size = self._sizes[block][item]
                    hits = hits[
                        (sizes[hits] == item_size)
                        | (sizes[hits] < item_size) & (is_whole_text[hits] == 1)
                    ]
                    if len(hits := hits[np.argsort(starts[hits])]):
                        yield block.start + item, starts[hits], sizes[hits]


class IndexSearch:
    """Generate candidate window-item pairs that share enough weight to reach the threshold, with no false negatives."""

    def __init__(self, items: BenchmarkItems, threshold: float):
        # The union weighs at least as much as the item, so a match must contain at least threshold * item weight.
        self._index = ShingleIndex.build(
            items.shingles, items.weights, items.offsets, threshold
        )

    def candidates(self, shingles: np.ndarray, offsets: np.ndarray) -> Candidates:
        for item, starts in self._index.search(shingles):
            docs = offsets.searchsorted(starts, "right") - 1
            sizes = np.minimum(
                offsets[docs + 1] - offsets[docs], self._index.sizes[item]
            )
            if (in_bounds := starts + sizes <= offsets[docs + 1]).any():
                yield item, starts[in_bounds], sizes[in_bounds]
