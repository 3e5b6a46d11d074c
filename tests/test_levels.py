"""Tests for computing SKU demand levels at multiple forecast origins."""

import pytest

from shelfcast.operators import features
from tests import shop


def test_historical_sales_weights_are_not_recomputed_per_origin(spark, monkeypatch):
    units = shop.weekly_pattern(900)
    origin_offsets = [900, 3, 860, 861, 867, 874, 880, 893]
    session = spark.newSession()
    weight_calls = spark.sparkContext.accumulator(0)
    sales_df = shop.make_dataset(
        session,
        sales_daily=shop.sales("A", units) + shop.sales("B", units[:30], first=870),
    ).sales
    session.udf.register("counted", lambda days: weight_calls.add(1) or days, "int")
    original_weight = features._weight
    monkeypatch.setattr(
        features, "_weight", lambda days: original_weight(f"counted({days})")
    )

    levels = features.compute_sku_levels(
        sales_df, list(map(shop.day, origin_offsets))
    ).collect()
    expected = {("A", shop.day(n)): shop.level(units[:n]) for n in origin_offsets}
    expected |= {
        ("B", shop.day(n)): shop.level(units[: n - 870])
        for n in origin_offsets
        if n > 870
    }
    assert {(row.sku, row.origin): row.sku_code for row in levels} == pytest.approx(
        expected, rel=1e-12
    )
    assert weight_calls.value < 4 * len(units)
