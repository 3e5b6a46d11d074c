"""Queries that clean the four extracts and audit the excluded rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import audit, joins, quarantine, series
from shelfcast.plans import ingestion
from shelfcast.plans.dataset import Dataset
from shelfcast.queries.inputs import (
    read_clean_table,
    load_dataset,
    make_output_dir,
    publish_table,
    load_series_dataset,
)
from shelfcast.sources.extracts import load_extracts, read_table
from shelfcast.sources.runs import records
from shelfcast.sources.specs import (
    CALENDAR,
    EXTRACTS,
    MASTER,
    SALES,
    SNAPSHOTS,
    TableSpec,
)
from shelfcast.sources.workspace import stage


def _run_table_cleaning(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    return ingestion.run_cleaning(
        read_table(spark, data_dir, spec), spec, make_output_dir(spark)
    ).table("clean")


def _check_all_extracts(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[DataFrame, TableSpec], DataFrame],
) -> DataFrame:
    extracts = load_extracts(spark, data_dir)
    return joins.union_by_name(check(extracts.raw(spec), spec) for spec in EXTRACTS)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed, validated row per SKU and day, and quarantine the remaining raw rows."""
    return _run_table_cleaning(spark, data_dir, SALES)


def clean_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed, validated row per product, and quarantine the remaining raw rows."""
    return _run_table_cleaning(spark, data_dir, MASTER)


def clean_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed, validated row per calendar day, and quarantine the remaining raw rows."""
    return _run_table_cleaning(spark, data_dir, CALENDAR)


def clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed, validated inventory snapshot per SKU and date, and quarantine the remaining raw rows."""
    return _run_table_cleaning(spark, data_dir, SNAPSHOTS)


def invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid raw row with the first validation rule it fails, so it can be fixed upstream."""
    return publish_table(
        "quarantine", _check_all_extracts(spark, data_dir, quarantine.invalid_rows)
    ).drop("cells")


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that still have conflicting rows after normalising and removing exact duplicates."""
    return _check_all_extracts(spark, data_dir, audit.key_conflicts)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, duplicate, conflicting and retained raw rows in each extract."""
    return _check_all_extracts(spark, data_dir, audit.cleaning_audit)


def extract_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each extract's order-independent fingerprint, as recorded in a run's manifest."""
    return ingestion.source_fingerprints(load_extracts(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing days in each SKU's history. Demand on these days is unknown, not zero."""
    return series.series_gaps(read_clean_table(spark, data_dir, SALES))


def stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs whose sales end before the last date in the extract."""
    dataset = load_series_dataset(spark, data_dir)
    return series.stale_series(dataset.series, dataset.end)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales SKUs missing from the product master and sales dates missing from the calendar."""
    return ingestion.Ingestion(
        load_dataset(spark, data_dir, MASTER, CALENDAR)
    ).orphan_keys


def unmatched_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inventory snapshots with no matching product record, and record their counts in the manifest."""
    snapshots, master = (
        read_clean_table(spark, data_dir, spec) for spec in (SNAPSHOTS, MASTER)
    )
    unmatched = stage(joins.unmatched_inventory(snapshots, master), "unmatched")
    counts = unmatched.selectExpr(
        "count(*) AS unmatched_rows", "count(DISTINCT sku) AS unmatched_skus"
    )
    return publish_table(
        "inventory_unmatched", unmatched, lambda: records(counts)[0]
    ).selectExpr(
        "sku",
        "snapshot_date",
        "on_hand",
        "on_order",
        "lead_time_days",
        "inventory_value",
    )


def ingest_analysis_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingestion job and return clean sales joined with product, calendar and as-of inventory data."""
    return ingestion.run_ingestion(
        Dataset.load(spark, data_dir), make_output_dir(spark)
    ).table("analysis_ready")
