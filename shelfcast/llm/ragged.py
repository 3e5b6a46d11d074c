"""Ragged arrays: variable-length lists stored as a flat array plus offsets (each list's start, then the final end)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_lists(
    values: np.ndarray, offsets: np.ndarray, operation: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each list with ``operation`` (sum by default) using a 64-bit dtype. Empty lists yield 0."""
    result = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = offsets[1:] > offsets[:-1]
    result[non_empty] = operation.reduceat(
        values, offsets[:-1][non_empty], dtype=result.dtype
    )
    return result


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the ranges ``[start, end)``. No two may share a start or an end."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def range_union_indices(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the indices in the union of the ranges ``[start, end)``, in ascending order."""
    order = np.argsort(starts)
    max_ends = np.maximum.accumulate(ends[order])
    clipped_starts = np.maximum(starts[order], np.append(0, max_ends)[:-1])
    return ranges(clipped_starts, max_ends - clipped_starts)


def iter_chunk_ranges(
    offsets: np.ndarray, max_elements: int
) -> Iterator[tuple[int, int]]:
    """Yield ranges of consecutive lists with at most ``max_elements`` in total. A longer list gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield start, end
        start = end


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each list into a binary value holding the raw bytes of its elements."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
