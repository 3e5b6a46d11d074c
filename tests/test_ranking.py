import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc

from shelfcast.operators.abc import classify_abc
from shelfcast.operators.analytics import top_movers
from shelfcast.operators.ranking import with_position, with_running_total
from tests import shop


@pytest.fixture(scope="module")
def rows():
    """Return skewed test data: one group holds most rows, and many amounts are tied."""
    rng = random.Random(3)
    return [
        (rng.choice([1, 2, 2, 2, 2, 3]), f"S{index:03}", float(rng.randint(0, 4)))
        for index in range(400)
    ]


def test_positions_within_groups_are_consecutive_across_partitions(spread_spark, rows):
    df = spread_spark.createDataFrame(rows, "view INT, sku STRING, amount DOUBLE")
    ranked_rows = with_position(
        df, [desc("amount"), "sku"], "place", within=["view"]
    ).collect()
    for view in (1, 2, 3):
        view_rows = sorted(
            (row for row in ranked_rows if row.view == view),
            key=lambda row: (-row.amount, row.sku),
        )
        assert [row.place for row in view_rows] == list(
            range(1, sum(row[0] == view for row in rows) + 1)
        )


def test_running_totals_accumulate_across_partitions(spread_spark, rows):
    df = spread_spark.createDataFrame(rows, "view INT, sku STRING, amount DOUBLE")
    ranked_rows = (
        with_running_total(df, [desc("amount"), "sku"], "amount")
        .orderBy("position")
        .collect()
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[1]))
    *prefix_sums, grand_total = accumulate(
        (amount for *_, amount in sorted_rows), initial=0
    )
    assert [(row.sku, row.total_before, row.grand_total) for row in ranked_rows] == [
        (sku, prefix_sum, grand_total)
        for (_, sku, _), prefix_sum in zip(sorted_rows, prefix_sums)
    ]


def test_top_movers_breaks_ties_by_sku_despite_floating_point_error(spark):
    sales_df = shop.make_dataset(
        spark, sales_daily=shop.sales("A", [0.3, 0]) + shop.sales("B", [0.1, 0.2])
    ).sales
    assert [
        row.sku
        for row in top_movers(sales_df, shop.day(1)).orderBy("mover_rank").collect()
    ] == ["A", "B"]


@pytest.mark.parametrize(
    ("revenues", "classes"),
    [
        ([0.7, 0.1, 0.1, 0.05, 0.05], "AABBC"),
        ([80.0, 15.0, 5.0, None], "ABCC"),
        ([0.0, None], "CC"),
    ],
)
def test_cumulative_share_at_threshold_falls_in_next_abc_class(
    spread_spark, revenues, classes
):
    skus_df = spread_spark.createDataFrame(
        list(zip("VWXYZ", revenues)), "sku STRING, total_revenue DOUBLE"
    )
    assert (
        "".join(
            row.abc_class
            for row in classify_abc(skus_df).orderBy("revenue_rank").collect()
        )
        == classes
    )
