"""Test that each SKU's trailing sales history is shuffled as one row per forecast origin."""

from shelfcast.functions.literals import day
from shelfcast.operators import history, series
from shelfcast.sources.workspace import stage
from tests import shop
from tests.metrics import measured

SKUS, DAYS = 5, 60


def test_sku_histories_are_built_without_shuffling_daily_rows(spread_spark):
    sales_df = spread_spark.range(SKUS * DAYS, numPartitions=1).selectExpr(
        f"string(id DIV {DAYS}) AS sku",
        f"date_add({day(shop.day(0))}, int(id % {DAYS})) AS sale_date",
        *(
            f"double(id % {DAYS}) AS {name}"
            for name in ("units_sold", "price", "revenue")
        ),
    )
    profile_df = stage(
        series.with_panel_flag(
            series.build_series_profile(sales_df), shop.day(DAYS - 1)
        ),
        "series",
    )
    origin_offsets = [3, 40, 50, DAYS]
    with measured(spread_spark) as metrics:
        rows = history.build_sku_histories(
            stage(sales_df, "sales"),
            profile_df,
            None,
            list(map(shop.day, origin_offsets)),
        ).collect()
    assert metrics.rows_shuffled <= 2 * SKUS * len(origin_offsets) == 2 * len(rows)
    for row in rows:
        expected_units = range(row.history_days)[-28:]
        assert row.origin == shop.day(row.history_days) and row.trailing_units == list(
            expected_units
        )
        assert (row.trailing_mean, row.last_price) == (
            sum(expected_units) / len(expected_units),
            expected_units[-1],
        )
