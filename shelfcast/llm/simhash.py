"""SimHash fingerprints for windows of weighted shingles, and exact search within a Hamming radius."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from shelfcast.llm.ragged import lengths_to_offsets, ranges, range_union_indices
from shelfcast.llm.words import splitmix64

_FINGERPRINT_BITS = 64
_NUM_BLOCKS = 4
_BUCKETS_PER_BLOCK = 1 << _FINGERPRINT_BITS // _NUM_BLOCKS
_MAX_FINGERPRINTS = 8
_MAX_VOTE_WEIGHT = 255


class SimHashParams(NamedTuple):
    """Two windows are candidates if any of their independent ``fingerprints`` differ in at most ``radius`` bits."""

    fingerprints: int
    radius: int

    @classmethod
    def reaching(cls, similarity: float, recall: float) -> SimHashParams:
        """Return the smallest radius, then fewest fingerprints, achieving ``recall`` at the given Jaccard similarity.

        Shingles vote with the square roots of their weights, so a pair with similarity ``s`` has a cosine similarity of
        at least ``2s / (1 + s)``. Each bit then differs with probability at most ``angle / pi`` (Charikar, 2002).
        """
        p_flip = math.acos(2 * similarity / (1 + similarity)) / math.pi
        for radius in range(_NUM_BLOCKS - 1, _FINGERPRINT_BITS, _NUM_BLOCKS):
            miss_distances = range(radius + 1, _FINGERPRINT_BITS + 1)
            p_miss = sum(
                math.comb(_FINGERPRINT_BITS, bits)
                * p_flip**bits
                * (1 - p_flip) ** (_FINGERPRINT_BITS - bits)
                for bits in miss_distances
            )
            for num_fingerprints in range(1, _MAX_FINGERPRINTS + 1):
                if p_miss**num_fingerprints <= 1 - recall:
                    return cls(num_fingerprints, radius)
        return cls(1, _FINGERPRINT_BITS)


def fingerprints(
    shingles: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    num_fingerprints: int,
) -> np.ndarray:
    """Compute a row of ``num_fingerprints`` fingerprints for each window. Weights must be at most 1.

    Votes are prefix-summed once over the shingles covered by any window, so the cost per window is independent of size.
    """
    covered = range_union_indices(starts, starts + sizes)
    local_starts = covered.searchsorted(starts)
    votes = np.ceil(_MAX_VOTE_WEIGHT * np.sqrt(weights[covered])).astype(np.int16)[
        :, None
    ]
    prefix_sums = np.zeros((len(covered) + 1, _FINGERPRINT_BITS), np.int32)
    result = np.empty((len(starts), num_fingerprints), np.uint64)
    for i, seed in enumerate(splitmix64(np.arange(num_fingerprints))):
        bits = (
            np.unpackbits(splitmix64(shingles[covered] ^ seed).view(np.uint8))
            .view(np.int8)
            .reshape(-1, _FINGERPRINT_BITS)
        )
        np.cumsum((2 * bits - 1) * votes, axis=0, dtype=np.int32, out=prefix_sums[1:])
        result[:, i] = np.packbits(
            prefix_sums.take(local_starts + sizes, 0)
            - prefix_sums.take(local_starts, 0)
            > 0
        ).view(np.uint64)
    return result


def within_radius(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return a mask of (``left``, ``right``) row pairs with any corresponding fingerprints within the Hamming radius.

    Uses multi-index hashing (Norouzi et al., 2012). Fingerprints that differ in at most ``radius`` bits differ in at
    most ``radius // 4`` bits in one of their four blocks. The larger side is indexed by block, and the smaller side
    probes all such variants of its own blocks, so there are no false negatives.
    """
    if len(left) < len(right):
        return within_radius(right, left, radius).T
    values = np.arange(_BUCKETS_PER_BLOCK)
    flip_masks = values[np.bitwise_count(values) <= radius // _NUM_BLOCKS]
    is_match = np.zeros((len(left), len(right)), bool)
    for block, (index_keys, query_keys) in enumerate(
        zip(left.view(np.uint16).T, right.view(np.uint16).T)
    ):
        counts = np.bincount(index_keys, minlength=_BUCKETS_PER_BLOCK)
        probe_keys = (query_keys[:, None] ^ flip_masks).ravel()
        hits = np.flatnonzero((counts > 0).take(probe_keys))
        bucket_sizes = counts[probe_keys[hits]]
        left_rows = np.argsort(index_keys, stable=True)[
            ranges(lengths_to_offsets(counts)[probe_keys[hits]], bucket_sizes)
        ]
        right_rows = np.repeat(hits // len(flip_masks), bucket_sizes)
        fingerprint_index = block // _NUM_BLOCKS
        in_radius = (
            np.bitwise_count(
                left[left_rows, fingerprint_index]
                ^ right[right_rows, fingerprint_index]
            )
            <= radius
        )
        is_match[left_rows[in_radius], right_rows[in_radius]] = True
    return is_match
