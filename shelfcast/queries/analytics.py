"""Sales analytics queries: demand totals, trends, seasonality and SKU rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import abc, analytics, history, joins, recent, series
from shelfcast.plans.reports import split_calendar_reports
from shelfcast.queries.inputs import (
    read_clean_table,
    make_output_dir,
    load_series_dataset,
)
from shelfcast.settings import RECENT_DAYS
from shelfcast.sources.extracts import read_table
from shelfcast.sources.runs import publish
from shelfcast.sources.specs import CALENDAR, MASTER, SALES
from shelfcast.sources.workspace import stage


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.aggregate_daily_demand(read_clean_table(spark, data_dir, SALES))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total demand per day across all products."""
    return analytics.daily_totals(_days(spark, data_dir))


def trend_and_lifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 28-day trend, weekend lift and promotion lift."""
    daily_demand = stage(_days(spark, data_dir), "days")
    return analytics.trend_and_lifts(daily_demand, series.get_latest_date(daily_demand))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all SKUs by units sold in the last 28 days, with the change from the previous 28 days."""
    return analytics.top_movers(
        *recent.stage_recent_clean_sales(
            read_table(spark, data_dir, SALES), 2 * RECENT_DAYS
        )
    )


def seasonal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean demand per SKU-day by weekday and by month, flagging peaks and troughs."""
    return analytics.seasonal_profiles(_days(spark, data_dir))


def calendar_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean demand and sample sizes for holidays and named events, and publish them as two report tables."""
    summary = analytics.summarize_calendar_events(
        _days(spark, data_dir), read_clean_table(spark, data_dir, CALENDAR)
    )
    reports = split_calendar_reports(stage(summary, "events"))
    run = publish(spark, make_output_dir(spark), reports)
    return joins.union_by_name(run.table(name) for name in reports)


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each forecastable SKU as A, B or C by cumulative revenue share."""
    dataset = load_series_dataset(spark, data_dir, MASTER)
    return abc.classify_abc(
        history.select_forecastable_skus(
            dataset.series, dataset.master, dataset.next_origins
        )
    )


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily demand quantiles per category, for promotion and non-promotion days."""
    return analytics.compute_demand_quantiles(
        read_clean_table(spark, data_dir, SALES),
        read_clean_table(spark, data_dir, MASTER),
    )


def approx_active_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of SKUs offered and sold per category and month, to identify slow-moving categories."""
    return analytics.count_active_skus(
        read_clean_table(spark, data_dir, SALES),
        read_clean_table(spark, data_dir, MASTER),
    )
