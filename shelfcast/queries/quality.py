"""Data quality queries that find inconsistencies in cleaned data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import quality
from shelfcast.plans.ingestion import build_quality_report
from shelfcast.queries.inputs import read_clean_table, load_dataset, make_output_dir
from shelfcast.sources.runs import publish, records
from shelfcast.sources.specs import MASTER, SALES, SNAPSHOTS


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one JSON audit record of snapshot freshness, join coverage and all quality findings."""
    report = build_quality_report(load_dataset(spark, data_dir, MASTER, SNAPSHOTS))
    run = publish(spark, make_output_dir(spark), {"data_quality": records(report)[0]})
    return run.document_frame("data_quality", report.schema)


def inventory_value_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inventory snapshots whose book value differs from units on hand times the product master's unit cost."""
    snapshots, master = (
        read_clean_table(spark, data_dir, spec) for spec in (SNAPSHOTS, MASTER)
    )
    return quality.find_inventory_value_mismatches(snapshots, master)


def negative_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose cost exceeds their selling price."""
    return quality.find_negative_margins(read_clean_table(spark, data_dir, MASTER))


def sales_before_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with sales rows dated before their recorded launch date."""
    return quality.find_sales_before_launch(
        read_clean_table(spark, data_dir, SALES),
        read_clean_table(spark, data_dir, MASTER),
    )


def revenue_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales rows whose revenue differs from units times price."""
    return quality.find_revenue_mismatches(read_clean_table(spark, data_dir, SALES))
