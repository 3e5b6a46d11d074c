"""Vectorised word tokenisation and 64-bit hashing of words and word windows over Arrow string arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.ragged import lengths_to_offsets, ranges

WHITESPACE = b" \t\n\v\f\r"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_lookup_table(byte_values: bytes | range) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


# Byte class tables for ``tokenize``. A word is a run of bytes of the same class, and class 0 marks delimiters.
NON_WHITESPACE = (~byte_lookup_table(WHITESPACE)).astype(np.uint8)
ALPHANUMERIC = np.array(
    [byte > 127 or chr(byte).isalnum() for byte in range(256)], np.uint8
)
ALPHANUMERIC_OR_PUNCTUATION = NON_WHITESPACE + ALPHANUMERIC


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts and the offset of each text."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets. This is the inverse of ``text_bytes``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def prepend_space(texts: pa.StringArray) -> pa.StringArray:
    """Prepend a space to each non-empty text."""
    return pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a bijection on 64-bit integers."""
    mixed = values.view(np.uint64) + _GOLDEN_RATIO
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return splitmix64(first * _GOLDEN_RATIO + second.view(np.uint64))


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each span ``data[start:end]`` in 8-byte chunks. Spans must be non-empty."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = ranges(0, chunk_counts) << 3
    positions = np.repeat(starts, chunk_counts) + chunk_offsets
    chunks = (
        uint64_view[positions]
        & _PREFIX_BYTE_MASKS[np.minimum(np.repeat(ends, chunk_counts) - positions, 8)]
    )
    chunk_hashes = splitmix64(chunks ^ splitmix64(chunk_offsets + (seed << 40)))
    return hash_pairs(
        np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1]),
        ends - starts,
    )


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` elements by repeatedly doubling the window width."""
    width = 1
    while width < size:
        step = min(width, size - width)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        width += step
    return hashes


class Words(NamedTuple):
    """A batch of tokenised texts: each word's byte range in ``data`` and the index of each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends, seed)

    def window_counts(self, size: int) -> np.ndarray:
        return np.maximum(self.counts - size + 1, 0)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that does not cross a text boundary."""
        return ranges(self.offsets[:-1], self.window_counts(size))


def tokenize(texts: pa.Array, class_table: np.ndarray = NON_WHITESPACE) -> Words:
    data, text_offsets = text_bytes(texts)
    byte_classes = class_table.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[word_runs]
    return Words(
        data, starts, boundaries[word_runs + 1], np.searchsorted(starts, text_offsets)
    )
