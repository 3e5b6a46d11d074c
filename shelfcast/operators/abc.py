"""ABC classification of SKUs by cumulative revenue share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from shelfcast.functions.literals import double, case_when
from shelfcast.operators.ranking import with_running_total

# A SKU gets the first class whose threshold exceeds the revenue share of all higher-ranked SKUs, otherwise 'C'.
ABC_THRESHOLDS = {"A": 0.80, "B": 0.95}


def classify_abc(skus: DataFrame) -> DataFrame:
    """Rank SKUs by ``total_revenue`` and assign ABC classes. If there is no revenue at all, every SKU is 'C'.

    Revenue is summed in whole cents, so a share exactly on a threshold gets the same class under any partitioning.
    """
    revenue_df = skus.selectExpr(
        "sku",
        "round(coalesce(total_revenue, 0), 2) AS hist_revenue",
        "rint(hist_revenue * 100) AS cents",
    )
    conditions = {
        name: f"share_before < {double(threshold)}"
        for name, threshold in ABC_THRESHOLDS.items()
    }
    return with_running_total(
        revenue_df, [desc("hist_revenue"), "sku"], "cents"
    ).selectExpr(
        "sku",
        "hist_revenue",
        "position AS revenue_rank",
        "coalesce(try_divide(total_before, grand_total), 1) AS share_before",
        f"{case_when(conditions, 'C')} AS abc_class",
    )
