"""Serialize row ranges as compressed columnar blocks that stay compact even with few rows.

Short runs of doubles or string offsets compress poorly. Strings are therefore encoded with lengths instead of offsets,
doubles as integer hundredths plus an XOR residual, and bytes of equal significance are grouped into byte planes.
The encoding is lossless and supports string, boolean and fixed-width columns.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_SCALABLE_VALUE = np.iinfo(np.int32).max // 100


def _cell_dtype(data_type: pa.DataType) -> np.dtype:
    if data_type == pa.string():
        return np.dtype([("valid", bool), ("length", np.int32)])
    if data_type == pa.float64():
        return np.dtype(
            [("valid", bool), ("hundredths", np.int32), ("missed", np.int64)]
        )
    return np.dtype(
        [
            ("valid", bool),
            ("value", bool if data_type == pa.bool_() else f"V{data_type.byte_width}"),
        ]
    )


def _get_string_offsets(column: pa.Array) -> np.ndarray:
    return np.frombuffer(
        column.buffers()[1], np.int32, len(column) + 1, 4 * column.offset
    )


def _to_byte_planes(column: pa.Array) -> np.ndarray:
    """Encode a column as a matrix with one row per byte of its ``_cell_dtype``."""
    cells = np.empty(len(column), _cell_dtype(column.type))
    cells["valid"] = column.is_valid()
    if column.type == pa.string():
        cells["length"] = np.diff(_get_string_offsets(column))
    elif column.type == pa.float64():
        values = column.fill_null(0).to_numpy()
        cells["hundredths"] = np.rint(
            np.where(abs(values) < _MAX_SCALABLE_VALUE, values, 0) * 100
        )
        cells["missed"] = values.view(np.int64) ^ (cells["hundredths"] / 100).view(
            np.int64
        )
    elif column.type == pa.bool_():
        cells["value"] = column.fill_null(False)
    else:
        dtype = cells.dtype["value"]
        cells["value"] = np.frombuffer(
            column.buffers()[1], dtype, len(column), dtype.itemsize * column.offset
        )
    return cells.view(np.uint8).reshape(len(column), -1).T.copy()


def _column(
    data_type: pa.DataType, planes: np.ndarray, string_data: Iterator[np.ndarray]
) -> pa.Array:
    cells = planes.T.copy().view(_cell_dtype(data_type)).ravel()
    if data_type == pa.string():
        parts = [
            np.append(0, cells["length"]).cumsum(dtype=np.int64),
            next(string_data),
        ]
    elif data_type == pa.float64():
        parts = [(cells["hundredths"] / 100).view(np.int64) ^ cells["missed"]]
    elif data_type == pa.bool_():
        parts = [np.packbits(cells["value"], bitorder="little")]
    else:
        parts = [cells["value"].copy()]
    buffers = list(
        map(pa.py_buffer, [np.packbits(cells["valid"], bitorder="little"), *parts])
    )
    return pa.Array.from_buffers(
        pa.large_string() if data_type == pa.string() else data_type,
        len(cells),
        buffers,
    ).cast(data_type)


def packed(
    batch: pa.RecordBatch, borders: Iterable[int]
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(uncompressed size, compressed block)`` for each row range between consecutive ``borders``."""
    planes = np.vstack([_to_byte_planes(column) for column in batch.columns])
    strings = [
        (_get_string_offsets(column), column.buffers()[2])
        for column in batch.columns
        if column.type == pa.string()
    ]
    codec = pa.Codec("zstd")
    for start, stop in pairwise(borders):
        parts = [
            planes[:, start:stop].tobytes(),
            *(data[offsets[start] : offsets[stop]] for offsets, data in strings),
        ]
        payload = b"".join(
            [np.array(list(map(len, parts)), np.int64).tobytes(), *parts]
        )
        yield len(payload), codec.compress(payload, asbytes=True)


def unpack_blocks(
    blocks: Iterable[tuple[int, bytes]], schema: pa.Schema
) -> pa.RecordBatch:
    """Decode blocks produced by ``packed`` into a single record batch, preserving row order."""
    widths = [_cell_dtype(data_type).itemsize for data_type in schema.types]
    codec = pa.Codec("zstd")
    part_count = 1 + schema.types.count(pa.string())

    def decompress_parts(size: int, block: bytes) -> list[np.ndarray]:
        payload = codec.decompress(block, size)
        sizes = np.frombuffer(payload, np.int64, part_count)
        return np.split(
            np.frombuffer(payload, np.uint8, offset=sizes.nbytes), sizes.cumsum()[:-1]
        )

    planes, *string_data = zip(*(decompress_parts(*block) for block in blocks))
    planes, string_data = [part.reshape(sum(widths), -1) for part in planes], map(
        np.concatenate, string_data
    )
    spans = zip(schema.types, pairwise(np.cumsum([0, *widths])))
    columns = [
        _column(
            data_type, np.hstack([part[start:stop] for part in planes]), string_data
        )
        for data_type, (start, stop) in spans
    ]
    return pa.record_batch(columns, schema=schema)
