"""Per-SKU changes between consecutive published plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shelfcast.functions.literals import exprs, case_when
from shelfcast.functions.numbers import percent

_COMPARED_COLUMNS = ("abc_class", "flag", "recommended_order_qty")


def _filter_to_shared_dates(df: DataFrame, other: DataFrame) -> DataFrame:
    """Keep rows whose forecast date is also in ``other``. Its dates span one horizon, so they are safe to broadcast."""
    return df.join(
        broadcast(other.select("forecast_date").distinct()),
        "forecast_date",
        "left_semi",
    )


def compute_forecast_revisions(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Sum two forecast timelines per SKU over their overlapping future dates.

    Only those dates are shuffled, and by SKU alone: adding the date to the join key would force a second shuffle for
    the aggregation.
    """
    previous, current = (
        timeline.where("row_type = 'future'") for timeline in (previous, current)
    )
    previous_overlap = _filter_to_shared_dates(previous, current).selectExpr(
        "sku", "forecast_date AS previous_date", "forecast AS previous"
    )
    return (
        _filter_to_shared_dates(current, previous)
        .join(previous_overlap, "sku")
        .where("datediff(forecast_date, previous_date) = 0")
        .groupBy("sku")
        .agg(
            *exprs(
                "count(*) AS shared_days",
                "round(sum(previous), 6) AS previous_forecast_units",
                "round(sum(forecast), 6) AS forecast_units",
            )
        )
    )


def plan_changes(
    previous: DataFrame, current: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Return each SKU in either summary with its previous and current class and decision, and its forecast revision."""
    previous_plan = previous.selectExpr(
        "sku",
        "true AS was_planned",
        *(f"{name} AS previous_{name}" for name in _COMPARED_COLUMNS),
    )
    status_expr = case_when(
        {"added": "was_planned IS NULL", "dropped": "is_planned IS NULL"}, "kept"
    )
    return (
        current.selectExpr("sku", "true AS is_planned", *_COMPARED_COLUMNS)
        .join(revisions, "sku", "left")
        .join(previous_plan, "sku", "full")
        .selectExpr(
            "sku",
            f"{status_expr} AS status",
            *(
                prefix + name
                for name in _COMPARED_COLUMNS
                for prefix in ("previous_", "")
            ),
            "coalesce(shared_days, 0) AS shared_days",
            "previous_forecast_units",
            "forecast_units",
            f"{percent('forecast_units - previous_forecast_units', 'previous_forecast_units')} AS revision_pct",
        )
    )
