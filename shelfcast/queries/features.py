"""Queries for model features and per-SKU state at the next forecast origin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import features, history
from shelfcast.plans.dataset import Dataset
from shelfcast.queries.inputs import read_clean_table, load_dataset, load_series_dataset
from shelfcast.sources.specs import MASTER, PROMOTION_PLAN


def _build_next_origin_histories(dataset: Dataset) -> DataFrame:
    return history.build_sku_histories(
        dataset.sales, dataset.series, dataset.master, dataset.next_origins
    )


def sku_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense integer code, in sorted order, to every SKU with sales or a product record."""
    dataset = load_series_dataset(spark, data_dir, MASTER)
    return features.assign_sku_codes(dataset.series, dataset.master)


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 13 leakage-free features and the demand label for each panel day with at least four weeks of history."""
    dataset = load_dataset(spark, data_dir, MASTER)
    panel = (
        dataset.panel_by_sku(num_tasks)
        if (num_tasks := dataset.sorting_tasks)
        else dataset.panel
    )
    return features.training_frame(
        panel, features.assign_sku_codes(dataset.series, dataset.master)
    )


def origin_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's history length, last price and last 28 days of unit sales."""
    state = history.build_origin_state(
        _build_next_origin_histories(load_dataset(spark, data_dir, MASTER))
    )
    return state.selectExpr(
        "sku", "origin", "history_days", "last_price", "recent_units"
    )


def step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features for each SKU's first forecast day, using the same definitions as in training."""
    dataset = load_dataset(spark, data_dir, MASTER)
    return features.build_first_step_features(
        history.build_origin_state(_build_next_origin_histories(dataset)),
        features.assign_sku_codes(dataset.series, dataset.master),
        read_clean_table(spark, data_dir, PROMOTION_PLAN),
    )


def sparse_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a constant daily forecast for new and short-history SKUs from the category mean or their own mean."""
    return history.compute_sparse_fallback(
        _build_next_origin_histories(load_dataset(spark, data_dir, MASTER))
    ).drop("origin")
