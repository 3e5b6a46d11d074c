"""An inverted index for finding all windows that contain a given fraction of a passage's weighted shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shelfcast.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    iter_chunk_ranges,
    ranges,
    reduce_lists,
)

# Batch sizes bound the memory used per search step, regardless of how long or repetitive a text is.
WINDOW_BATCH_SIZE = 1 << 14
_HIT_BATCH_SIZE = 1 << 18

_SLOT_BITS = 22
_TOLERANCE = 1e-6


class ShingleIndex(NamedTuple):
    """Maps each shingle in ``keys`` to a posting list of the ``passages`` containing it and its ``weights`` in them.

    A passage's lowest-weight shingles are common phrases with the longest posting lists. Up to half of the required
    weight, they are left out of the index and assumed to be in every window, so there are no false negatives. The
    indexed shingles must supply the remaining weight, ``needed``.
    """

    sizes: np.ndarray
    needed: np.ndarray
    used_slots: np.ndarray
    keys: np.ndarray
    offsets: np.ndarray
    passages: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls,
        shingles: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        min_overlap: float,
    ) -> ShingleIndex:
        required_weight = min_overlap * reduce_lists(weights, offsets)
        indexed = []
        for passage, (start, end) in enumerate(pairwise(offsets)):
            _, positions, frequencies = np.unique(
                shingles[start:end], return_index=True, return_counts=True
            )
            order = np.argsort(weights[start + positions], stable=True)
            positions = start + positions[order]
            total_weights = weights[positions] * frequencies[order]
            is_pruned = np.cumsum(total_weights) <= required_weight[passage] / 2
            required_weight[passage] -= total_weights[is_pruned].sum() + _TOLERANCE
            indexed.append(positions[~is_pruned])
        indexed = np.concatenate(indexed)
        indexed = indexed[np.argsort(shingles[indexed])]
        keys, counts = np.unique(shingles[indexed], return_counts=True)
        used_slots = np.zeros(1 << _SLOT_BITS, bool)
        used_slots[keys >> 64 - _SLOT_BITS] = True
        return cls(
            np.diff(offsets),
            required_weight,
            used_slots,
            keys,
            lengths_to_offsets(counts),
            parent_indices(offsets)[indexed],
            weights[indexed],
        )

    def search(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate passage with the starts of passage-sized windows, a superset of the true matches.

        A passage may be yielded more than once, with increasing starts. A window may extend past the last shingle.
        """
        lookahead = int(self.sizes.max()) - 1
        for batch_start in range(0, len(shingles), WINDOW_BATCH_SIZE):
            posting_starts, counts = self._lists(
                shingles[batch_start : batch_start + WINDOW_BATCH_SIZE + lookahead]
            )
            for chunk_start, chunk_end in iter_chunk_ranges(
                lengths_to_offsets(counts[:WINDOW_BATCH_SIZE]), _HIT_BATCH_SIZE
            ):
                chunk = slice(chunk_start, chunk_end + lookahead)
                passages, starts = self._heavy_windows(
                    posting_starts[chunk], counts[chunk], chunk_end - chunk_start
                )
                unique_passages, boundaries = np.unique(passages, return_index=True)
                yield from zip(
                    unique_passages.tolist(),
                    np.split(starts + batch_start + chunk_start, boundaries[1:]),
                )

    def _lists(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each shingle's posting list."""
        posting_starts, counts = np.zeros((2, len(shingles)), np.int64)
        positions = np.flatnonzero(self.used_slots[shingles >> 64 - _SLOT_BITS])
        key_indices = self.keys[:-1].searchsorted(shingles[positions])
        posting_starts[positions] = self.offsets[key_indices]
        counts[positions] = (
            self.offsets[key_indices + 1] - self.offsets[key_indices]
        ) * (self.keys[key_indices] == shingles[positions])
        return posting_starts, counts

    def _heavy_windows(
        self, posting_starts: np.ndarray, counts: np.ndarray, num_windows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows among the first ``num_windows`` with enough hit weight, sorted by passage and start."""
        postings = ranges(posting_starts, counts)
        hits = self.passages[postings] << 32 | np.repeat(np.arange(len(counts)), counts)
        order = np.argsort(hits)
        hits = hits[order]
        prefix_sums = np.concatenate([[0], np.cumsum(self.weights[postings[order]])])
        passages = hits >> 32
        positions = hits & 0xFFFFFFFF
        sizes = self.sizes[passages]
        candidates = np.flatnonzero(
            prefix_sums[hits.searchsorted(hits + sizes)] - prefix_sums[:-1]
            >= self.needed[passages]
        )
        # Checking windows that start at a hit is enough: shifting a window to its first hit never loses a hit.
        earliest_starts = np.maximum(
            positions - np.minimum(np.diff(hits, prepend=-1), sizes) + 1, 0
        )[candidates]
        lengths = np.maximum(
            np.minimum(positions[candidates] + 1, num_windows) - earliest_starts, 0
        )
        return np.repeat(passages[candidates], lengths), ranges(
            earliest_starts, lengths
        )
