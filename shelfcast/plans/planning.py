"""End-to-end planning job: read the extracts and publish forecasts, stock decisions, audits and reports as one run."""

from __future__ import annotations

import math
from collections.abc import Collection
from datetime import timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfcast.concurrency import shared_property, run_in_parallel
from shelfcast.operators import abc, evaluation, forecasting, history, policy
from shelfcast.plans.backtest import WEEKLY_MEASURES, Backtest
from shelfcast.plans.dataset import Dataset
from shelfcast.plans.forecasters import Forecaster, ModelForecaster, NaiveForecaster
from shelfcast.plans.ingestion import Ingestion
from shelfcast.plans.modelling import final_feature_importance
from shelfcast.plans.outlook import ForwardForecast
from shelfcast.plans.reports import SalesReports, publish_reports
from shelfcast.plans.review import ProxyValidation, StockReview
from shelfcast.plans.serving import compute_load_checks
from shelfcast.settings import NO_CATEGORY, SEASONAL_NAIVE, RunOptions
from shelfcast.sources.extracts import load_extracts
from shelfcast.sources.runs import (
    Outputs,
    RunDraft,
    SavedRun,
    Table,
    in_sku_buckets,
    publish,
    records,
)
from shelfcast.sources.specs import MASTER, SNAPSHOTS, TableSpec
from shelfcast.sources.workspace import working_tables

# Bucket sizing is a trade-off: a lookup opens one file per table and bucket, but loading a run lists every file.
_SKUS_PER_BUCKET = 20_000
_LEAST_BUCKETS, _MOST_BUCKETS = 8, 8_192


class Plan:
    """Builds the tables and manifest common to all planning runs, regardless of forecaster."""

    def __init__(
        self,
        forecaster: Forecaster,
        ingestion: Ingestion,
        fixed_method: str | None = None,
        **scenarios: str,
    ):
        self.forecaster = forecaster
        self.data = forecaster.data
        self.ingestion = ingestion
        self.backtest = Backtest(forecaster, fixed_method)
        self.review = StockReview(forecaster)
        self._scenarios = scenarios

    def enforce_rules(self) -> None:
        """Run the strict-mode checks before any model is fitted or output is written."""
        self.ingestion.enforce_rules()
        self.backtest.refuse_short_history()
        self.forecaster.refuse_unsupported_skus(self.data.next_origins)

    @shared_property
    def outlook(self) -> ForwardForecast:
        return ForwardForecast(
            self.backtest,
            self.data.figures(SNAPSHOTS)["working_days"],
            **self._scenarios,
        )

    def _abc_classes(self) -> DataFrame:
        skus_df = history.select_forecastable_skus(
            self.data.series, self.data.master, self.data.next_origins
        )
        return abc.classify_abc(skus_df).select("sku", "hist_revenue", "abc_class")

    def sku_summary(self) -> DataFrame:
        """Return one row per forecast SKU with all inputs needed to recompute its stock decision."""
        forecasts_df, abc_df, decisions_df = run_in_parallel(
            self.data.spark,
            lambda: self.outlook.sku_forecasts,
            self._abc_classes,
            lambda: self.review.decisions,
        )
        if not self.data.has(MASTER):
            forecasts_df = forecasts_df.fillna(NO_CATEGORY, subset=["category"])
        policy_df = decisions_df.selectExpr(
            *policy.POLICY_INPUTS,
            "snapshot_date",
            "flag",
            "recommended_order_qty",
            "order_value",
        )
        return (
            forecasts_df.join(abc_df, "sku")
            .join(policy_df, "sku", "left")
            .selectExpr("*", "snapshot_date IS NOT NULL AS inventory_available")
        )

    @property
    def _buckets(self) -> int:
        num_buckets = math.ceil(
            max(self.data.observed_skus, self.data.clean_row_count(MASTER))
            / _SKUS_PER_BUCKET
        )
        return min(max(num_buckets, _LEAST_BUCKETS), _MOST_BUCKETS)

    def _for_lookups(self, df: DataFrame) -> Table:
        return Table(df, sku_buckets=self._buckets)

    def _forecasts(self) -> Table:
        """Build the run's largest table, shuffling paths into SKU buckets before exploding them to daily rows."""
        timeline_df = self.outlook.dealt_timeline(
            partial(in_sku_buckets, buckets=self._buckets)
        )
        return Table(timeline_df, sku_buckets=self._buckets, dealt=True)

    def outputs(self) -> Outputs:
        """Return the outputs, listing those that start the longest dependency chains before those that reuse them."""
        backtest = self.backtest
        review_outputs = dict(self.review.outputs())
        return {
            "forecasts": self._forecasts,
            "recommendations": review_outputs.pop("recommendations"),
            "sku_inputs": lambda: self._for_lookups(self.sku_summary()),
            "backtest_predictions": lambda: backtest.selected_predictions,
            "weekly_backtest": lambda: evaluation.aggregate_weekly(
                backtest.selected_predictions, WEEKLY_MEASURES
            ),
            "model_metrics": lambda: backtest.metrics,
            "weekly_forecasts": lambda: self._for_lookups(self.outlook.weekly),
            **review_outputs,
        }

    def manifest(self) -> dict[str, Any]:
        end_date = self.data.end
        options = self.forecaster.options
        lineage, backtest_metadata = run_in_parallel(
            self.data.spark, self.ingestion.lineage, self.backtest.description
        )
        final_fits = (
            audit
            for audit in backtest_metadata["fit_audits"]
            if audit["fit_kind"] == "final"
        )
        return {
            **lineage,
            "currency": options.currency,
            "forecast_start": end_date and end_date + timedelta(days=1),
            "forecast_end": end_date
            and end_date + timedelta(days=options.horizon_days),
            "horizon_days": options.horizon_days,
            "interval": "Nominal 95% band from normal backtest errors; not calibrated",
            **backtest_metadata,
            **self.review.description(),
            "inventory_unmatched_skus": self.data.unmatched_skus,
            "final_train_rows": sum(audit["train_rows"] for audit in final_fits),
        }

    def conclusion(self, draft: RunDraft) -> dict[str, Any]:
        """Return the manifest fields computed from the written tables."""
        run = draft.so_far()
        output_metrics = run.manifest["outputs"]
        return {
            "inventory_skus": output_metrics["recommendations"]["rows"],
            "blocked_skus": output_metrics["inventory_blockers"]["rows"],
            "load_checks": compute_load_checks(run),
        }


def run_baseline_planning(
    data: Dataset, output_dir: str, options: RunOptions = RunOptions()
) -> SavedRun:
    """Publish a fast seasonal-naive baseline run. Lookups and dashboards can serve it like any other run."""
    plan = Plan(
        NaiveForecaster(data, options),
        Ingestion(data, audited=options.strict),
        fixed_method=SEASONAL_NAIVE,
    )
    if options.strict:
        plan.enforce_rules()
    return publish(
        data.spark, output_dir, plan.outputs(), plan.manifest, conclude=plan.conclusion
    )


def run_model_planning(
    data: Dataset, output_dir: str, options: RunOptions = RunOptions()
) -> SavedRun:
    """Publish the full run: ingestion outputs, model forecasts and diagnostics, stock decisions and report tables."""
    forecaster = ModelForecaster(data, options)
    plan = Plan(
        forecaster, Ingestion(data), promoted_path=forecasting.EVERY_DAY_PROMOTED
    )
    if options.strict:
        plan.enforce_rules()
    validation = ProxyValidation(forecaster)
    # Tables that do not depend on a model are written while the models train.
    outputs = {
        **plan.ingestion.outputs(),
        **SalesReports(data).outputs(),
        "unsupported_skus": lambda: forecaster.unsupported_skus(data.next_origins),
        "risk_proxy_predictions": lambda: validation.outcomes,
        **plan.outputs(),
        "fold_metrics": lambda: plan.backtest.fold_metrics,
        "promotion_scenario": lambda: forecasting.compute_promotion_sensitivity(
            plan.outlook.paths, options.horizon_days
        ),
        "feature_importance": partial(final_feature_importance, forecaster),
        "risk_proxy_metrics": lambda: validation.metrics,
    }

    def fit_and_build_manifest() -> dict[str, Any]:
        review_dates = filter(
            None, [plan.review.review_date, *validation.replay.horizons]
        )
        forecaster.fit_all([*plan.backtest.origins, *data.next_origins, *review_dates])
        return plan.manifest()

    def finalize_run(draft: RunDraft) -> dict[str, Any]:
        tasks = [
            partial(plan.conclusion, draft),
            partial(plan.ingestion.write_audit, draft),
        ]
        tasks.append(lambda: {"risk_proxy_metrics": records(validation.metrics)})
        if options.keep_models:
            tasks.append(
                lambda: {"models": forecaster.save_models(draft.path("models"))}
            )
        return {
            name: value
            for fields in run_in_parallel(data.spark, *tasks)
            for name, value in fields.items()
        }

    return publish(
        data.spark, output_dir, outputs, fit_and_build_manifest, conclude=finalize_run
    )


def run_planning(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    report_dir: str | None = None,
    allow_partial: bool = False,
    options: RunOptions = RunOptions(),
    ignored_specs: Collection[TableSpec] = (),
) -> SavedRun:
    """Run the planning job on a directory of extracts, and export its reports as CSV if ``report_dir`` is set.

    With ``allow_partial``, only the sales extract is required; missing stock inputs produce empty stock tables
    with the usual schema. Extracts in ``ignored_specs`` are treated as missing even if their files exist.
    All intermediate tables are removed when the job ends.
    """
    with working_tables(spark):
        extracts = load_extracts(
            spark, source_dir, allow_partial=allow_partial, ignored=ignored_specs
        )
        run = run_model_planning(Dataset(extracts).cleaned(), output_dir, options)
    if report_dir:
        publish_reports(run, report_dir)
    return run
