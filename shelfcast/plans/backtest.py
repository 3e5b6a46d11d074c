"""Rolling-origin backtest: forecast from past origins, score every method and select the one to publish."""

from __future__ import annotations

from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame

from shelfcast.concurrency import shared_property
from shelfcast.errors import DataValidationError
from shelfcast.functions.literals import string
from shelfcast.operators import cold_start, evaluation, forecasting, model
from shelfcast.plans.dataset import Dataset
from shelfcast.plans.forecasters import Forecaster
from shelfcast.plans.ingestion import Ingestion
from shelfcast.settings import MIN_HISTORY_DAYS
from shelfcast.sources.runs import RunDraft, SavedRun, publish
from shelfcast.sources.workspace import stage

WEEKLY_MEASURES = ("actual", "forecast", "baseline", "moving_average")


class Backtest:
    """Backtest over consecutive folds ending on the last sales date. ``fixed_method`` overrides model selection."""

    def __init__(self, forecaster: Forecaster, fixed_method: str | None = None):
        self.forecaster = forecaster
        self.data = forecaster.data
        self.options = forecaster.options
        self._fixed_method = fixed_method
        self._methods = {
            name: forecasting.METHOD_COLUMNS[name] for name in forecaster.methods
        }

    @property
    def origins(self) -> list[date]:
        """The start date of each fold, in ascending order."""
        return [
            next_origin - timedelta(days=fold_offset * self.options.horizon_days)
            for next_origin in self.data.next_origins
            for fold_offset in range(self.options.folds, 0, -1)
        ]

    def refuse_short_history(self) -> None:
        """Raise if too little history precedes the first fold. Used in strict mode."""
        panel_start = self.data.panel_start
        if (
            panel_start is None
            or (self.origins[0] - panel_start).days < MIN_HISTORY_DAYS
        ):
            raise DataValidationError(
                "short_history", f"under {MIN_HISTORY_DAYS} days precede the first fold"
            )

    def _fold_paths(self) -> DataFrame:
        """Return forecast paths with actuals. The master is excluded, as its current state would leak into folds."""
        horizon_days = self.options.horizon_days
        paths = self.forecaster.paths(
            dict.fromkeys(self.origins, horizon_days), use_master=False
        )
        return evaluation.with_actual_paths(
            paths, self.data.sales, min(self.origins, default=None), horizon_days
        )

    def forecast_folds(self) -> DataFrame:
        """Return daily forecasts with actuals for all folds."""
        return forecasting.explode_daily_forecasts(
            self._fold_paths(), actual="actual_path[step]"
        )

    @shared_property
    def paths(self) -> DataFrame:
        """The fold forecasts as a staging table, with one row per SKU and fold instead of one per day."""
        return stage(self._fold_paths(), "backtest")

    @shared_property
    def predictions(self) -> DataFrame:
        """The rows of ``forecast_folds``, read from the staged ``paths`` for jobs that use them more than once."""
        return forecasting.explode_daily_forecasts(
            self.paths, actual="actual_path[step]"
        )

    @shared_property
    def _scores(self) -> DataFrame:
        return stage(
            evaluation.compute_forecast_metrics(self.predictions, self._methods).drop(
                "actual_units"
            ),
            "scores",
        )

    @shared_property
    def selected_method(self) -> str:
        return self._fixed_method or evaluation.select_best_method(self._scores)

    @property
    def metrics(self) -> DataFrame:
        return self._scores.selectExpr(
            "*", f"model = {string(self.selected_method)} AS selected"
        )

    @property
    def fold_metrics(self) -> DataFrame:
        return evaluation.compute_forecast_metrics(
            self.predictions, self._methods, by=["origin"]
        )

    @property
    def selected_predictions(self) -> DataFrame:
        return evaluation.with_selected_method(self.predictions, self.selected_method)

    @shared_property
    def error_profile(self) -> DataFrame:
        return stage(
            evaluation.compute_sku_error_profile(self.selected_predictions), "errors"
        )

    def _fit_kinds(self, with_final: bool = True) -> dict[date, str]:
        final_origins = self.data.next_origins if with_final else []
        return dict.fromkeys(self.origins, "fold") | dict.fromkeys(
            final_origins, "final"
        )

    def fit_audit(self) -> DataFrame:
        return model.build_fit_audit(self.data.series, self._fit_kinds())

    def description(self, with_final: bool = True) -> dict[str, Any]:
        """Return manifest metadata about the fits and the selected method."""
        return {
            "test_start": min(self.origins, default=None),
            "test_end": self.data.end,
            "selected_model": self.selected_method,
            **self.forecaster.description(),
            "fit_audits": self.forecaster.fit_audits(self._fit_kinds(with_final)),
        }


def run_backtest(forecaster: Forecaster, output_dir: str) -> SavedRun:
    """Publish daily and weekly backtest predictions, with pooled and per-fold metrics."""
    backtest = Backtest(forecaster)
    if forecaster.options.strict:
        Ingestion(forecaster.data).enforce_rules()
        backtest.refuse_short_history()
    outputs = {
        "backtest_predictions": lambda: backtest.predictions,
        "weekly_backtest": lambda: evaluation.aggregate_weekly(
            backtest.predictions, WEEKLY_MEASURES
        ),
        "model_metrics": lambda: backtest.metrics,
        "fold_metrics": lambda: backtest.fold_metrics,
    }
    return publish(
        backtest.data.spark,
        output_dir,
        outputs,
        lambda: backtest.description(with_final=False),
    )


def run_cold_start_validation(data: Dataset, output_dir: str) -> SavedRun:
    """Publish ``launch_replays`` and the resulting ``fallback_accuracy`` of peer-based and own-history forecasts."""
    with RunDraft(data.spark, output_dir) as draft:
        draft.write(
            "launch_replays",
            cold_start.launch_replays(
                data.sales, data.series, data.master, data.panel_start
            ),
        )
        draft.write(
            "fallback_accuracy",
            cold_start.fallback_accuracy(draft.so_far().table("launch_replays")),
        )
        return draft.commit({"as_of": data.end, "panel_start": data.panel_start})
