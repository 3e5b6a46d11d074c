"""Test the column block encoding used to shuffle large daily tables."""

import numpy as np
import pyarrow as pa

from shelfcast.operators.column_blocks import packed, unpack_blocks


def test_round_trip_is_lossless():
    doubles = [
        7.0,
        None,
        14.95,
        -0.0,
        1 / 3,
        5e-324,
        -1.7e308,
        np.nan,
        np.inf,
        21_474_836.47,
    ]
    integers = [0, -1, None, 2**31 - 1, *range(6)]
    batch = pa.record_batch(
        {
            "text": ["skipped", "", None, "DÖ-1", "x" * 70_000, "\0", *"abcd"],
            "no_text": pa.nulls(10, pa.string()),
            "double": doubles,
            "flag": [True, None, False, True, None] * 2,
            **{
                str(dtype): pa.array(integers, dtype)
                for dtype in (pa.int32(), pa.date32(), pa.timestamp("us", "UTC"))
            },
        }
    ).slice(1)
    decoded = unpack_blocks(packed(batch, [0, 1, 4, 9]), batch.schema)
    assert decoded.drop_columns("double").equals(batch.drop_columns("double"))
    assert repr(decoded["double"].to_pylist()) == repr(doubles[1:])


def test_small_sales_blocks_are_smaller_than_zstd_compressed_arrow():
    rng = np.random.default_rng(0)
    units = rng.poisson(9, 4000)
    cents = rng.integers(99, 5000, 4000)
    skus = [f"AB-{number:08d}" for number in rng.integers(1, 99, 4000).cumsum()]
    batch = pa.record_batch(
        {
            "sku": skus,
            "units": units / 1,
            "revenue": units * cents / 100,
            "price": cents / 100,
            "code": ["XTS"] * 4000,
        }
    )
    baseline_bytes = sum(
        len(pa.compress(batch.slice(start, 500).serialize(), "zstd"))
        for start in range(0, 4000, 500)
    )
    assert (
        sum(len(block) for _, block in packed(batch, range(0, 4001, 500)))
        < 0.7 * baseline_bytes
    )
