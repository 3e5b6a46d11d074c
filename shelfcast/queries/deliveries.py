"""Queries over delivered CSV files, stored one file per row in the ``extract_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import deliveries, lineage
from shelfcast.queries.inputs import publish_table, read_stored_table


def _read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stored_table(spark, data_dir, "extract_files")


def read_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each file into cells labelled by that file's header, resolving provider column aliases."""
    return deliveries.read_cells(_read_files(spark, data_dir))


def extract_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the header of each recognised file for missing or ambiguous required columns."""
    return deliveries.check_headers(_read_files(spark, data_dir))


def delivery_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first strict ingestion rule that each delivery violates, in both full and partial mode."""
    return deliveries.validate_deliveries(_read_files(spark, data_dir))


def source_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and SHA-256 hash of each file and publish them as a lineage table."""
    return publish_table(
        "lineage", lineage.compute_file_fingerprints(_read_files(spark, data_dir))
    )
