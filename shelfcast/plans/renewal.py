"""Refresh forecasts weekly from a saved model and the latest sales, without retraining.

<model>/                   the tree model, its model card and the SKUs it was trained on
<output>/<origin>/         runs for one origin; a rerun publishes a new run and leaves all others unchanged
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.concurrency import run_named_in_parallel
from shelfcast.errors import SavedRunError
from shelfcast.functions.literals import day
from shelfcast.operators import first_week, forecasting
from shelfcast.plans.dataset import Dataset
from shelfcast.plans.forecasters import SavedModelForecaster
from shelfcast.plans.ingestion import Ingestion
from shelfcast.settings import RunOptions
from shelfcast.sources import files
from shelfcast.sources.runs import SavedRun, open_run, publish, records
from shelfcast.sources.workspace import stage


def refresh_forecasts(
    model_dir: str,
    data: Dataset,
    origins: Sequence[date],
    output_dir: str,
    options: RunOptions = RunOptions(),
) -> dict[date, SavedRun]:
    """Publish the daily ``forecasts``, ``sku_summary`` and ``first_week_accuracy`` for each origin.

    No model is fitted, and all origins are forecast in one pass. Origins on or before the model's last training date
    are rejected. Accuracy covers only SKUs with actuals for the full first week; rerun an origin to backfill it.
    """
    forecaster, origins = SavedModelForecaster(data, model_dir, options), sorted(
        set(origins)
    )
    if options.strict:
        Ingestion(data).enforce_rules()
        forecaster.refuse_unsupported_skus(origins)
    paths_df = forecaster.paths(dict.fromkeys(origins, options.horizon_days))
    trained_skus_df = forecaster.trained_skus.selectExpr("sku", "true AS in_training")
    paths_df = first_week.with_first_week_totals(paths_df, data.sales, origins).join(
        trained_skus_df, "sku", "left"
    )
    # Sort by origin so that each origin's writes can skip the Parquet pages of other origins.
    paths_df = stage(
        paths_df.fillna(False, "in_training").sortWithinPartitions("origin"), "paths"
    )
    accuracy_by_origin = {
        row.pop("origin"): row for row in records(first_week.compute_accuracy(paths_df))
    }

    def publish_origin(origin: date) -> SavedRun:
        origin_paths_df = paths_df.where(f"origin = {day(origin)}")
        outputs = {
            "forecasts": forecasting.explode_daily_forecasts(origin_paths_df),
            "sku_summary": first_week.sku_summary(origin_paths_df),
            "first_week_accuracy": accuracy_by_origin.get(origin, {"skus": 0}),
        }
        metadata = {"origin": origin, "as_of": data.end, **forecaster.description()}
        return publish(data.spark, f"{output_dir}/{origin}", outputs, lambda: metadata)

    return run_named_in_parallel(
        data.spark, {origin: partial(publish_origin, origin) for origin in origins}
    )


def read_refreshed_table(
    spark: SparkSession, output_dir: str, table_name: str
) -> DataFrame:
    """Read a table across all origins published by ``refresh_forecasts``, using the latest run of each."""
    manifest_paths = files.glob_paths(spark, f"{output_dir}/*/manifests/[0-9]*.json")
    if not manifest_paths:
        raise SavedRunError(f"No forecast has been renewed in {output_dir}")
    roots = {
        posixpath.dirname(posixpath.dirname(manifest_path))
        for manifest_path in manifest_paths
    }
    return spark.read.parquet(
        *(open_run(spark, root).path(table_name) for root in sorted(roots))
    )
