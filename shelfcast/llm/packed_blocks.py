"""Vectorized patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 128 values as deltas from the block minimum, in the following little-endian layout:

====================  ===========================================================================
4 bytes               the minimum
1 byte                ``width``, the bit width needed for the chosen percentile of the deltas
1 byte                the number of exceptions (deltas that need more than ``width`` bits)
1 byte                the number of bytes used for each exception's high bits
``16 * width`` bytes  the low ``width`` bits of all deltas, stored as bit planes
1 byte each           the positions of the exceptions
remaining bytes       the high bits of the exceptions
====================  ===========================================================================
"""

from __future__ import annotations

import math

import numpy as np

from shelfcast.llm.ragged import lengths_to_offsets, ranges

VALUES_PER_BLOCK = 128

_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)
_PLANE_BYTES = VALUES_PER_BLOCK // 8


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _section_sizes(header: np.ndarray) -> np.ndarray:
    """Return the byte sizes of each block's header, bit planes, exception positions and exception high bits."""
    width = header["width"].astype(np.int64)
    exceptions = header["exceptions"].astype(np.int64)
    sizes = (
        np.full_like(width, _HEADER_DTYPE.itemsize),
        width * _PLANE_BYTES,
        exceptions,
    )
    return np.stack([*sizes, exceptions * header["exception_bytes"]])


def _section_indices(starts: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    return [
        ranges(start, size)
        for start, size in zip(starts + sizes.cumsum(axis=0) - sizes, sizes)
    ]


def pack_blocks(
    values: np.ndarray, percentile: float = 0.9
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed bytes and the size of each block. A partial final block is padded with its last value."""
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % VALUES_PER_BLOCK), "edge"
    ).reshape(-1, VALUES_PER_BLOCK)
    sorted_blocks = np.sort(blocks, axis=1)
    deltas = blocks - sorted_blocks[:, :1]
    width = _bit_length(
        sorted_blocks[:, math.ceil(percentile * VALUES_PER_BLOCK) - 1]
        - sorted_blocks[:, 0]
    )
    high_bits = deltas >> width[:, None].astype("<u4")
    block_indices, positions = np.divmod(
        np.flatnonzero(high_bits != 0), VALUES_PER_BLOCK
    )

    header = np.empty(len(blocks), _HEADER_DTYPE)
    header["minimum"], header["width"] = sorted_blocks[:, 0], width
    header["exceptions"] = np.bincount(block_indices, minlength=len(blocks))
    header["exception_bytes"] = (
        _bit_length(sorted_blocks[:, -1] - sorted_blocks[:, 0]) - width + 7
    ) // 8

    planes = np.empty((len(blocks), width.max(initial=0), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(deltas & (1 << bit) != 0).reshape(-1, _PLANE_BYTES)
    patches = high_bits[block_indices, positions].view(np.uint8).reshape(-1, 4)
    sections = (
        header.view(np.uint8),
        planes[np.arange(planes.shape[1]) < width[:, None]].ravel(),
        positions,
        patches[np.arange(4) < header["exception_bytes"][block_indices, None]],
    )
    sizes = _section_sizes(header)
    starts = lengths_to_offsets(sizes.sum(axis=0))
    packed = np.empty(starts[-1], np.uint8)
    for indices, section in zip(_section_indices(starts[:-1], sizes), sections):
        packed[indices] = section
    return packed, np.diff(starts)


def unpack_blocks(packed: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks that start at the given byte offsets."""
    header = (
        packed[starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .ravel()
        .view(_HEADER_DTYPE)
    )
    _, low_bits, positions, high_bits = (
        packed[indices] for indices in _section_indices(starts, _section_sizes(header))
    )
    width = header["width"].astype("<u4")

    planes = np.zeros((len(starts), width.max(initial=0), _PLANE_BYTES), np.uint8)
    planes[np.arange(planes.shape[1]) < width[:, None]] = low_bits.reshape(
        -1, _PLANE_BYTES
    )
    values = np.repeat(header["minimum"], VALUES_PER_BLOCK)
    for bit in range(planes.shape[1]):
        values += np.unpackbits(planes[:, bit]) * np.uint32(1 << bit)

    block_indices = np.repeat(np.arange(len(starts)), header["exceptions"])
    patches = np.zeros((len(block_indices), 4), np.uint8)
    patches[np.arange(4) < header["exception_bytes"][block_indices, None]] = high_bits
    values[block_indices * VALUES_PER_BLOCK + positions] += (
        patches.ravel().view("<u4") << width[block_indices]
    )
    return values
