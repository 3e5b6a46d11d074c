"""Queries that serve lookups (``score_requests``) and saved dashboard filters (``dashboard_views``) from a saved run.

The data directory contains no run, so each query first publishes a baseline run and then reads only from that run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import history, serving
from shelfcast.plans.dataset import Dataset
from shelfcast.plans.planning import run_baseline_planning
from shelfcast.plans.serving import ServedPlan, build_action_list_export
from shelfcast.queries.inputs import (
    load_dataset,
    make_output_dir,
    load_series_dataset,
    read_stored_table,
)
from shelfcast.settings import RunOptions
from shelfcast.sources.runs import publish
from shelfcast.sources.specs import MASTER, SNAPSHOTS

# The ISO 4217 code reserved for testing; not a real currency.
_EXAMPLE_CURRENCY = "XTS"


def _build_served_plan(
    dataset: Dataset, options: RunOptions = RunOptions()
) -> ServedPlan:
    return ServedPlan(
        run_baseline_planning(dataset, make_output_dir(dataset.spark), options),
        allow_empty=True,
    )


def _load_served_plan(spark: SparkSession, data_dir: str) -> ServedPlan:
    return _build_served_plan(load_dataset(spark, data_dir, MASTER, SNAPSHOTS))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stored_table(spark, data_dir, "score_requests")


def _read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stored_table(spark, data_dir, "dashboard_views")


def score_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each lookup request, reporting the reason for any rejection."""
    dataset = load_series_dataset(spark, data_dir, MASTER)
    known_skus = history.select_forecastable_skus(
        dataset.series, dataset.master, dataset.next_origins
    )
    return serving.validate_requests(
        serving.requested_skus(_read_requests(spark, data_dir)), known_skus
    )


def score_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's daily forecast and stock risk at the requested service level, for every accepted request."""
    results = _load_served_plan(spark, data_dir).answers(
        _read_requests(spark, data_dir)
    )
    publish(
        spark, make_output_dir(spark), {"refused_requests": results["refused_requests"]}
    )
    return results["scores"]


def score_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored SKU's full stock recommendation for every accepted request, most urgent first."""
    return _load_served_plan(spark, data_dir).answers(_read_requests(spark, data_dir))[
        "recommendations"
    ]


def score_disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted request's metadata: declared currency, both cutoff dates and SKUs without risk data."""
    plan = _build_served_plan(
        load_dataset(spark, data_dir, MASTER, SNAPSHOTS),
        RunOptions(currency=_EXAMPLE_CURRENCY),
    )
    return plan.disclosures(_read_requests(spark, data_dir))


def filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's category filter options and the SKUs in each, in display order."""
    return _load_served_plan(spark, data_dir).filter_choices()


def sku_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backtest and forecast series for each requested SKU, with daily and weekly prediction intervals."""
    return _load_served_plan(spark, data_dir).drilldown(_read_requests(spark, data_dir))


def planning_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKUs selected by each view, with their risk flag at the view's service level."""
    return _load_served_plan(spark, data_dir).planning_view(
        _read_views(spark, data_dir)
    )


def planning_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per view: product count, forecast units, and the number of SKUs to reorder and to clear."""
    return _load_served_plan(spark, data_dir).planning_kpis(
        _read_views(spark, data_dir)
    )


def view_stock_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock, safety stock, reorder point and cover per SKU for each view's stock table and decision grid."""
    return _load_served_plan(spark, data_dir).stock_positions(
        _read_views(spark, data_dir)
    )


def action_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's reorder and clearance actions, most urgent first, and export them as one CSV per view."""
    actions = _load_served_plan(spark, data_dir).action_list(
        _read_views(spark, data_dir)
    )
    publish(
        spark,
        make_output_dir(spark),
        {"action_list": build_action_list_export(actions)},
    )
    return actions


def segment_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand trend, seasonality, top movers and promotion lift for the SKUs in each view."""
    dataset = load_dataset(spark, data_dir, MASTER, SNAPSHOTS)
    return _build_served_plan(dataset).segment_insights(
        _read_views(spark, data_dir), dataset.sales
    )
