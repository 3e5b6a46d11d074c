"""Descriptive demand analytics over clean sales. Lifts are associations, not causal effects.

Most metrics build on ``aggregate_daily_demand``, which returns at most two rows per day regardless of SKU count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from shelfcast.functions.dates import MONTH_NAMES, WEEKDAY_NAMES, in_trailing_window
from shelfcast.functions.literals import day, exprs, string_array
from shelfcast.functions.numbers import percent_change
from shelfcast.operators.evaluation import QUANTILE_ACCURACY
from shelfcast.operators.joins import union_by_name, with_category
from shelfcast.operators.ranking import with_position
from shelfcast.settings import RECENT_DAYS

SEGMENT_TOP_MOVERS = 15


def _mean_units_expr(condition: str = "true") -> str:
    """Build an aggregate over ``aggregate_daily_demand`` for mean units per sales row where ``condition`` holds."""
    return f"try_divide(sum(IF({condition}, units, NULL)), sum(IF({condition}, sku_days, NULL)))"


def _lift_expr(condition: str) -> str:
    return percent_change(
        _mean_units_expr(condition), _mean_units_expr(f"NOT ({condition})")
    )


def _round_for_ranking(amount_expr: str) -> str:
    """Round off floating-point summation error, which depends on row order and would otherwise break exact ties."""
    return f"round({amount_expr}, 9)"


def _in_latest_period(end_date: date | None) -> str:
    return in_trailing_window("sale_date", day(end_date), RECENT_DAYS)


def _in_previous_period(end_date: date | None) -> str:
    return in_trailing_window(
        "sale_date", f"date_sub({day(end_date)}, {RECENT_DAYS})", RECENT_DAYS
    )


def aggregate_daily_demand(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum units and count sales rows per date and promotion flag."""
    return sales.groupBy(*by, "sale_date", "promotion").agg(
        *exprs("sum(units_sold) AS units", "count(*) AS sku_days")
    )


def daily_totals(daily_demand: DataFrame) -> DataFrame:
    return daily_demand.groupBy("sale_date").agg(
        *exprs("sum(units) AS units", "sum(sku_days) AS skus")
    )


def trend_and_lifts(daily_demand: DataFrame, end_date: date | None) -> DataFrame:
    """Compute the trend (last four weeks vs. the previous four), weekend lift and promotion lift."""
    return daily_demand.selectExpr(
        f"coalesce(sum(IF({_in_latest_period(end_date)}, units, 0)), 0) AS units_28d",
        f"coalesce(sum(IF({_in_previous_period(end_date)}, units, 0)), 0) AS previous_28d_units",
        f"{percent_change('units_28d', 'previous_28d_units')} AS trend_pct",
        f"{_lift_expr('weekday(sale_date) >= 5')} AS weekend_lift_pct",
        f"{_lift_expr('promotion = 1')} AS promotion_lift_pct",
    )


def top_movers(sales: DataFrame, end_date: date | None) -> DataFrame:
    """Rank every SKU with rows in the last four weeks by units, and include its change from the previous four."""
    in_latest = _in_latest_period(end_date)
    in_previous = _in_previous_period(end_date)
    totals = (
        sales.where(f"{in_latest} OR {in_previous}")
        .groupBy("sku")
        .agg(
            *exprs(
                f"{_round_for_ranking(f'sum(IF({in_latest}, units_sold, NULL))')} AS units_28d",
                f"sum(IF({in_latest}, revenue, NULL)) AS revenue_28d",
                f"{_round_for_ranking(f'sum(IF({in_previous}, units_sold, NULL))')} AS previous_28d_units",
            )
        )
        .where("units_28d IS NOT NULL")
    )
    return with_position(totals, [desc("units_28d"), "sku"], "mover_rank").selectExpr(
        "sku",
        "mover_rank",
        "units_28d",
        "revenue_28d",
        "previous_28d_units",
        "units_28d - previous_28d_units AS unit_change",
    )


def seasonal_profiles(daily_demand: DataFrame) -> DataFrame:
    """Compute mean units per SKU-day by weekday (always all seven) and month, flagging one peak and trough in each."""
    periods = daily_demand.selectExpr(
        "stack(2, 'weekday', weekday(sale_date) + 1, 'month', month(sale_date)) AS (profile, period_no)",
        "units",
        "sku_days",
    )
    all_weekdays = daily_demand.sparkSession.range(1, 8, numPartitions=1).selectExpr(
        "'weekday' AS profile", "int(id) AS period_no", "0L AS sku_days"
    )
    names_expr = f"IF(profile = 'weekday', {string_array(WEEKDAY_NAMES)}, {string_array(MONTH_NAMES)})"

    def is_top_ranked(direction: str) -> str:
        window = f"PARTITION BY profile ORDER BY {_round_for_ranking('mean_units')} {direction} NULLS LAST, period_no"
        return f"mean_units IS NOT NULL AND row_number() OVER ({window}) = 1"

    return (
        union_by_name([periods, all_weekdays])
        .groupBy("profile", "period_no")
        .agg(*exprs("sum(sku_days) AS sku_days", f"{_mean_units_expr()} AS mean_units"))
        .selectExpr(
            "profile",
            "period_no",
            f"element_at({names_expr}, period_no) AS period_name",
            "sku_days",
            "mean_units",
            f"{is_top_ranked('DESC')} AS is_peak",
            f"{is_top_ranked('ASC')} AS is_trough",
        )
    )


def summarize_calendar_events(
    daily_demand: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute mean demand and sample sizes by holiday flag and named event. The string 'None' is a regular label."""
    labels = calendar.selectExpr(
        "cal_date AS sale_date",
        "stack(2, 'holiday', string(is_holiday), 'event', promotion_event) AS (summary, label)",
    ).where("label IS NOT NULL")
    totals_by_date = daily_totals(daily_demand).withColumnRenamed("skus", "sku_days")
    return (
        totals_by_date.join(labels, "sale_date")
        .groupBy("summary", "label")
        .agg(
            *exprs(
                f"{_mean_units_expr()} AS mean_units",
                "sum(sku_days) AS sku_days",
                "count(*) AS calendar_days",
            )
        )
    )


def compute_demand_quantiles(sales: DataFrame, master: DataFrame) -> DataFrame:
    """Approximate the p50, p90 and p99 of daily units per category and promotion flag, using mergeable sketches."""
    quantiles_expr = (
        f"approx_percentile(units_sold, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        with_category(sales.select("sku", "promotion", "units_sold"), master)
        .groupBy("category", "promotion")
        .agg(*exprs("count(*) AS sku_days", f"{quantiles_expr} AS levels"))
        .selectExpr(
            "category",
            "promotion",
            "sku_days",
            "levels[0] AS p50",
            "levels[1] AS p90",
            "levels[2] AS p99",
        )
    )


def count_active_skus(sales: DataFrame, master: DataFrame) -> DataFrame:
    """Count the observed SKUs and the SKUs that sold any units, per category and month.

    Sales are pre-aggregated to one row per SKU and month before joining to the master. That makes the join thirty
    times smaller and removes any benefit from approximate counting, so the counts are exact.
    """
    monthly = sales.groupBy(
        *exprs("sku", "trunc(sale_date, 'month') AS month_start")
    ).agg(*exprs("count(*) AS days", "max(units_sold) > 0 AS sold"))
    return (
        with_category(monthly, master)
        .groupBy("category", "month_start")
        .agg(
            *exprs(
                "sum(days) AS sku_days",
                "count(*) AS observed_skus",
                "count_if(sold) AS selling_skus",
            )
        )
    )


def segment_insights(
    sales: DataFrame, members: DataFrame, end_date: date | None
) -> DataFrame:
    """Compute trend, seasonality, top movers and promotion lift for each ``view_id`` in a SKU membership table."""
    # One row per SKU is small relative to sales, so use a shuffle hash join to avoid sorting the sales side.
    views_by_sku = (
        members.groupBy("sku")
        .agg(expr("collect_list(view_id) AS view_ids"))
        .hint("shuffle_hash")
    )

    def explode_by_view(df: DataFrame) -> DataFrame:
        return df.join(views_by_sku, "sku").selectExpr(
            "* EXCEPT (view_ids)", "explode(view_ids) AS view_id"
        )

    groupings_expr = f"""stack(4,
        'daily_units', string(sale_date),
        'weekday_mean', {string_array(WEEKDAY_NAMES)}[weekday(sale_date)],
        'month_mean', string(month(sale_date)),
        'promotion_lift_pct', 'all') AS (measure, label)"""
    amount_expr = f"""CASE measure
        WHEN 'daily_units' THEN sum(units)
        WHEN 'promotion_lift_pct' THEN {_lift_expr('promotion = 1')}
        ELSE {_mean_units_expr()} END AS amount"""
    demand_metrics = (
        aggregate_daily_demand(explode_by_view(sales), by=["view_id"])
        .selectExpr("*", groupings_expr)
        .groupBy("view_id", "measure", "label")
        .agg(expr(amount_expr))
        .where("amount IS NOT NULL")
    )
    # Spark applies the row_number limit in each task before the shuffle, so no task receives all of a view's SKUs.
    rank_expr = "row_number() OVER (PARTITION BY view_id ORDER BY amount DESC, sku)"
    totals = (
        sales.where(_in_latest_period(end_date))
        .groupBy("sku")
        .agg(expr(f"{_round_for_ranking('sum(units_sold)')} AS amount"))
    )
    movers = (
        explode_by_view(totals)
        .selectExpr(
            "view_id",
            "'top_mover' AS measure",
            "sku AS label",
            "amount",
            f"{rank_expr} AS place",
        )
        .where(f"place <= {SEGMENT_TOP_MOVERS}")
    )
    return union_by_name([demand_metrics, movers.drop("place")])
