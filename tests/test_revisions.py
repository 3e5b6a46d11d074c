"""Tests for comparing forecasts between two runs."""

from shelfcast.functions.literals import day
from shelfcast.operators.changes import compute_forecast_revisions
from tests import shop
from tests.metrics import measured


def test_revisions_shuffle_only_overlapping_dates_once(spread_spark):
    def make_forecasts(start_offset, units):
        return spread_spark.range(50 * 56, numPartitions=2).selectExpr(
            "string(id DIV 56) AS sku",
            f"date_add({day(shop.day(start_offset))}, int(id % 56)) AS forecast_date",
            "'future' AS row_type",
            f"{units}D AS forecast",
        )

    with measured(spread_spark) as metrics:
        revisions = compute_forecast_revisions(
            make_forecasts(0, 2), make_forecasts(28, 3)
        ).collect()
    assert sorted(map(tuple, revisions)) == sorted(
        (str(sku), 28, 2 * 28, 3 * 28) for sku in range(50)
    )
    assert metrics.rows_shuffled <= 2 * (50 * 28 + 2 * 56)
