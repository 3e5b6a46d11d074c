"""Data-skipping filters for reading only the part of a stored table that a batch affects.

Tables are sorted by ``slot``, a hash bucket that holds a small set of SKUs. A batch's slots and dates become
filters that are pushed down to the scan, where Parquet statistics skip non-matching files and pages. The number
of distinct slots and dates is bounded regardless of batch size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from shelfcast.functions.literals import any_of, is_in_dates
from shelfcast.sources.batch_tables import Transform

SKU_SLOT_EXPR = "pmod(hash(sku), 65536) AS slot"

_MAX_RANGES = 200


def build_date_filter(batch_df: DataFrame, column: str) -> Transform:
    """Build a filter that keeps only the dates present in the batch."""
    dates = [date for (date,) in batch_df.select(column).distinct().collect()]
    return lambda df: df.where(is_in_dates(column, dates))


def build_slot_range_filter(batch_df: DataFrame) -> Transform:
    """Build a range filter covering the batch's slots, merging the closest ranges to stay within ``_MAX_RANGES``."""
    slots = np.sort(batch_df.select("slot").distinct().toArrow()["slot"].to_numpy())
    gaps = np.diff(slots)
    widest_gap_indices = np.sort(np.argsort(-gaps)[: _MAX_RANGES - 1])
    slot_groups = (
        np.split(slots, widest_gap_indices[gaps[widest_gap_indices] > 1] + 1)
        if len(slots)
        else []
    )
    return lambda df: df.where(
        any_of(f"slot >= {group[0]} AND slot <= {group[-1]}" for group in slot_groups)
    )
