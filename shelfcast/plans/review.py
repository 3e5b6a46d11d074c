"""Replay stock decisions as of a snapshot date, validate them against later sales, or compute them from a sheet."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from shelfcast.concurrency import shared_property, run_in_parallel
from shelfcast.functions.literals import lookup_count_by_date
from shelfcast.operators import forecasting, policy, proxies, stock
from shelfcast.operators.quarantine import raise_if_quarantined
from shelfcast.plans.forecasters import Forecaster, ModelForecaster
from shelfcast.plans.ingestion import Ingestion
from shelfcast.settings import DEFAULT_SERVICE_LEVEL, RunOptions
from shelfcast.sources.runs import Outputs, SavedRun, publish
from shelfcast.sources.specs import MASTER, POLICY_SHEET, SNAPSHOTS
from shelfcast.sources.workspace import stage


class PolicyReplay:
    """Builds point-in-time policy inputs for a set of snapshot dates in a single query plan.

    Always uses the forecaster's own method, because the backtest's selection would leak future information.
    """

    def __init__(self, forecaster: Forecaster, snapshot_dates: Sequence[date | None]):
        self.forecaster = forecaster
        review_horizons = forecaster.data.review_horizons
        self.horizons = {
            origin: review_horizons[origin]
            for origin in snapshot_dates
            if origin in review_horizons
        }

    @shared_property
    def paths(self) -> DataFrame:
        return stage(self.forecaster.paths(self.horizons), "stock-paths")

    @property
    def inputs(self) -> DataFrame:
        data = self.forecaster.data
        snapshots_df = stock.prepare_scorable_snapshots(
            data.eligible, data.sales, list(self.horizons)
        )
        if isinstance(self.forecaster, ModelForecaster):
            return stock.policy_inputs(
                snapshots_df.join(
                    self.paths.select("sku", "origin", "path"), ["sku", "origin"]
                )
            )
        return stock.policy_inputs(
            stock.with_naive_path(
                snapshots_df, lookup_count_by_date("origin", self.horizons)
            )
        )


class StockReview:
    """Stock decisions as of one snapshot date (default: the latest). A historical replay, not current stock."""

    def __init__(self, forecaster: Forecaster, review_date: date | None = None):
        self.forecaster = forecaster
        self.data = forecaster.data
        self._requested_date = review_date

    @property
    def review_date(self) -> date | None:
        return self._requested_date or self.data.review_date

    @shared_property
    def _replay(self) -> PolicyReplay:
        return PolicyReplay(self.forecaster, [self.review_date])

    @shared_property
    def inputs(self) -> DataFrame:
        return stage(self._replay.inputs, "policy-inputs")

    @shared_property
    def decisions(self) -> DataFrame:
        return policy.apply_policy_at_level(
            self.inputs, self.forecaster.options.service_level
        )

    @property
    def blockers(self) -> DataFrame:
        return stock.inventory_blockers(
            self.data.series, self.data.master, self.data.eligible, self.review_date
        )

    @property
    def run_blocker(self) -> str | None:
        """The reason code if the entire review is blocked, otherwise ``None``."""
        if not (self.data.has(MASTER) and self.data.has(SNAPSHOTS)):
            return "missing_extract"
        if not self.data.review_horizons:
            return "no_eligible_snapshot"
        return None if self._replay.horizons else "no_snapshot_on_review_date"

    def outputs(self) -> Outputs:
        outputs = {
            "recommendations": lambda: policy.with_action_rank(self.decisions),
            "inventory_blockers": lambda: self.blockers,
        }
        if isinstance(self.forecaster, ModelForecaster):
            outputs["inventory_forecasts"] = (
                lambda: forecasting.explode_daily_forecasts(self._replay.paths)
            )
        return outputs

    def description(self) -> dict[str, Any]:
        return {
            "inventory_as_of": self.review_date,
            "inventory_scope": "Historical snapshot review; not current stock",
            "demand_std_basis": "Week-over-week changes in the 56 days before the snapshot",
            "inventory_blocker": self.run_blocker,
            "service_level": self.forecaster.options.service_level,
        }


class ProxyValidation:
    """Evaluates risk flags from recent snapshot dates against subsequent sales, at the default service level."""

    def __init__(self, forecaster: Forecaster):
        self.forecaster = forecaster

    @shared_property
    def replay(self) -> PolicyReplay:
        data = self.forecaster.data
        snapshot_dates, _ = run_in_parallel(
            data.spark,
            lambda: proxies.replay_dates(
                data.snapshots, data.master, data.panel_start, data.end
            ),
            lambda: data.review_horizons,
        )
        return PolicyReplay(self.forecaster, snapshot_dates)

    def replay_outcomes(self) -> DataFrame:
        data = self.forecaster.data
        snapshot_dates = self.replay.horizons
        decisions_df = policy.apply_policy_at_level(
            self.replay.inputs, DEFAULT_SERVICE_LEVEL
        )
        return proxies.proxy_outcomes(
            decisions_df, data.sales, min(snapshot_dates, default=None), data.end
        )

    @shared_property
    def outcomes(self) -> DataFrame:
        return stage(self.replay_outcomes(), "outcomes")

    @property
    def metrics(self) -> DataFrame:
        return proxies.proxy_metrics(self.outcomes)

    def outputs(self) -> Outputs:
        return {
            "risk_proxy_predictions": lambda: self.outcomes,
            "risk_proxy_metrics": lambda: self.metrics,
        }


def run_stock_review(
    forecaster: Forecaster, output_dir: str, review_date: date | None = None
) -> SavedRun:
    """Publish the ranked ``recommendations``, their policy inputs and the blocking reason for each remaining SKU."""
    if forecaster.options.strict:
        Ingestion(forecaster.data).enforce_rules()
    review = StockReview(forecaster, review_date)
    outputs = {**review.outputs(), "policy_inputs": lambda: review.inputs}
    return publish(
        review.data.spark,
        output_dir,
        outputs,
        lambda: review.description() | forecaster.description(),
    )


def run_proxy_validation(forecaster: Forecaster, output_dir: str) -> SavedRun:
    """Publish each replayed flag with its outcome, and precision and recall per proxy."""
    if forecaster.options.strict:
        Ingestion(forecaster.data).enforce_rules()
    return publish(
        forecaster.data.spark,
        output_dir,
        ProxyValidation(forecaster).outputs(),
        forecaster.description,
    )


def run_sheet_review(
    sheet_df: DataFrame, output_dir: str, options: RunOptions = RunOptions()
) -> SavedRun:
    """Publish ranked ``recommendations`` for a planner-supplied stock sheet and quarantine its invalid rows."""
    violations_df = policy.find_policy_input_violations(sheet_df)
    if options.strict:
        raise_if_quarantined(violations_df, POLICY_SHEET)
    decisions_df = policy.apply_policy_at_level(
        policy.filter_valid_policy_rows(sheet_df), options.service_level
    )
    outputs = {
        "recommendations": lambda: policy.with_action_rank(decisions_df),
        "quarantine": violations_df,
    }
    return publish(
        sheet_df.sparkSession,
        output_dir,
        outputs,
        lambda: {"service_level": options.service_level},
    )
