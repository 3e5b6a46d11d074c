"""Helpers shared by the query modules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning
from shelfcast.plans.dataset import Dataset, SalesUsage
from shelfcast.plans.forecasters import ModelForecaster, NaiveForecaster
from shelfcast.sources.extracts import read_table
from shelfcast.sources.runs import publish
from shelfcast.sources.specs import SALES, TableSpec
from shelfcast.sources.workspace import new_scratch_path


def read_stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_clean_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read and clean a table without staging it, for queries that scan it only once."""
    return cleaning.clean_rows_without_text(read_table(spark, data_dir, spec), spec)


def load_dataset(
    spark: SparkSession, data_dir: str, *extra_specs: TableSpec
) -> Dataset:
    return Dataset.load(
        spark, data_dir, [SALES, *extra_specs], sales_use=SalesUsage.FIGURES
    )


def load_series_dataset(
    spark: SparkSession, data_dir: str, *extra_specs: TableSpec
) -> Dataset:
    """Load a dataset for queries that need one summary row per SKU but no row-level sales."""
    return Dataset.load(
        spark, data_dir, [SALES, *extra_specs], sales_use=SalesUsage.PROFILE
    )


def build_naive_forecaster(
    spark: SparkSession, data_dir: str, *extra_specs: TableSpec
) -> NaiveForecaster:
    return NaiveForecaster(load_dataset(spark, data_dir, *extra_specs))


def build_model_forecaster(
    spark: SparkSession, data_dir: str, *extra_specs: TableSpec
) -> ModelForecaster:
    return ModelForecaster(load_dataset(spark, data_dir, *extra_specs))


def make_output_dir(spark: SparkSession) -> str:
    return new_scratch_path(spark, "output")


def publish_table(
    name: str, df: DataFrame, get_details: Callable[[], dict] = dict
) -> DataFrame:
    """Publish a single table as a standalone run and return the stored table."""
    spark = df.sparkSession
    return publish(spark, make_output_dir(spark), {name: df}, get_details).table(name)
