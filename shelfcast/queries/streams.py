"""Queries that run the incremental jobs until all available input in the data directory has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.queries.inputs import read_clean_table, make_output_dir
from shelfcast.sources.extracts import read_table
from shelfcast.sources.specs import MASTER, PLANNER_FORECASTS, POLICY_SHEET, SALES
from shelfcast.streaming.base import IncrementalJob
from shelfcast.streaming.ledger import CategoryDemand, SalesLedger
from shelfcast.streaming.restatements import DemandState, ForecastMonitor, RestatedSales
from shelfcast.streaming.stock import LatestStock, StockAlerts


def _run_available_now(job: IncrementalJob, data_dir: str) -> DataFrame:
    job.follow(f"{data_dir}/{job.spec.name}.parquet").awaitTermination()
    return job.result()


def sales_restatement_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sales into a stored table in successive batches, with late corrections overwriting earlier values."""
    job = RestatedSales(spark, make_output_dir(spark))
    job.backfill(read_table(spark, data_dir, SALES))
    return job.result()


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sales as a stream, deduplicating rows and flagging keys that later receive conflicting values."""
    return _run_available_now(SalesLedger(spark, make_output_dir(spark)), data_dir)


def stream_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily units and revenue per category as sales arrive."""
    return _run_available_now(
        CategoryDemand(
            spark, make_output_dir(spark), read_clean_table(spark, data_dir, MASTER)
        ),
        data_dir,
    )


def stream_demand_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each SKU's last 28 days of demand as sales arrive."""
    return _run_available_now(DemandState(spark, make_output_dir(spark)), data_dir)


def stream_forecast_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the error and bias of planner forecasts per origin and SKU as sales arrive."""
    forecasts = read_clean_table(spark, data_dir, PLANNER_FORECASTS)
    return _run_available_now(
        ForecastMonitor(spark, make_output_dir(spark), forecasts), data_dir
    )


def stream_latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each SKU's latest stock position as inventory snapshots arrive."""
    return _run_available_now(LatestStock(spark, make_output_dir(spark)), data_dir)


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming inventory snapshot that breaches its SKU's policy thresholds."""
    return _run_available_now(
        StockAlerts(
            spark, make_output_dir(spark), read_table(spark, data_dir, POLICY_SHEET)
        ),
        data_dir,
    )
