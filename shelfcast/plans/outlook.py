"""Forward forecasts with prediction intervals, using the method selected by the backtest refitted on all history."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from shelfcast.concurrency import Once, shared_property, run_in_parallel
from shelfcast.functions.arrays import array_mean, array_sum
from shelfcast.functions.literals import string
from shelfcast.operators import calibration, evaluation, forecasting
from shelfcast.plans.backtest import Backtest
from shelfcast.plans.forecasters import Forecaster, ModelForecaster
from shelfcast.plans.ingestion import Ingestion
from shelfcast.settings import BOOSTED_TREES
from shelfcast.sources.runs import SavedRun, publish
from shelfcast.sources.workspace import stage


class ForwardForecast:
    """Forecasts starting the day after the last sales date.

    ``working_days`` can extend the forecast paths beyond the published horizon so that mean demand covers the
    longest lead time. ``scenarios`` are additional promotion paths for a model forecaster.
    """

    def __init__(self, backtest: Backtest, working_days: int = 0, **scenarios: str):
        self.backtest = backtest
        self.published_days = backtest.options.horizon_days
        self._working_days = max(working_days, self.published_days)
        self._scenarios = scenarios

    @shared_property
    def paths(self) -> DataFrame:
        horizons = dict.fromkeys(self.backtest.data.next_origins, self._working_days)
        return stage(
            self.backtest.forecaster.paths(horizons, **self._scenarios), "paths"
        )

    def _paths_and_errors(self) -> list[DataFrame]:
        return run_in_parallel(
            self.backtest.data.spark,
            lambda: self.paths,
            lambda: self.backtest.error_profile,
        )

    @shared_property
    def daily(self) -> DataFrame:
        paths_df, _ = self._paths_and_errors()
        daily_df = forecasting.explode_daily_forecasts(paths_df, self.published_days)
        return evaluation.with_selected_method(daily_df, self.backtest.selected_method)

    @property
    def timeline(self) -> DataFrame:
        return self.dealt_timeline(lambda paths_df: paths_df)

    def dealt_timeline(
        self, repartition: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the ``timeline``, partitioned by applying ``repartition`` to its forecast paths."""
        future_df, errors_df = self._paths_and_errors()
        return evaluation.build_forecast_timeline(
            self.backtest.paths, future_df, errors_df, self._selected_days, repartition
        )

    def _selected_days(
        self, paths_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        extra_cols = {
            "actual": "actual_path[step]",
            **{name: name for name in passthrough_cols},
        }
        daily_df = forecasting.explode_daily_forecasts(
            paths_df, self.published_days, **extra_cols
        )
        return evaluation.with_selected_method(daily_df, self.backtest.selected_method)

    @property
    def weekly(self) -> DataFrame:
        return evaluation.weekly_forecasts(self.daily, self.backtest.error_profile)

    @property
    def sku_forecasts(self) -> DataFrame:
        """One row per SKU with its total and mean forecast demand, forecast method and backtest errors."""
        selected_method = self.backtest.selected_method
        errors_df = self.backtest.error_profile.selectExpr(
            "sku", "daily_error_std AS forecast_error_std", "wape_pct"
        )
        return (
            self.paths.selectExpr(
                "*", f"{forecasting.METHOD_PATHS[selected_method]} AS selected_path"
            )
            .selectExpr(
                "sku",
                "category",
                "low_confidence",
                (
                    "method"
                    if selected_method == BOOSTED_TREES
                    else f"{string(selected_method)} AS method"
                ),
                "IF(history_days > 0, last_price, NULL) AS last_price",
                f"{array_sum(f'slice(selected_path, 1, {self.published_days})')} AS forecast_56d_units",
                f"{array_mean('selected_path')} AS forecast_avg_daily_demand",
            )
            .join(errors_df, "sku", "left")
        )


def run_forward_forecast(forecaster: Forecaster, output_dir: str) -> SavedRun:
    """Publish the daily timeline, the weekly forecast and the backtest metrics used to select the method."""
    backtest = Backtest(forecaster)
    if forecaster.options.strict:
        Ingestion(forecaster.data).enforce_rules()
        backtest.refuse_short_history()
        forecaster.refuse_unsupported_skus(forecaster.data.next_origins)
    if isinstance(forecaster, ModelForecaster):
        forecaster.expect([*backtest.origins, *forecaster.data.next_origins])
    forecast = ForwardForecast(backtest)
    outputs = {
        "forecasts": lambda: forecast.timeline,
        "weekly_forecasts": lambda: forecast.weekly,
        "model_metrics": lambda: backtest.metrics,
    }
    return publish(forecaster.data.spark, output_dir, outputs, backtest.description)


def run_interval_calibration(
    forecaster: Forecaster, output_dir: str, fixed_method: str | None = None
) -> SavedRun:
    """Publish ``band_multipliers`` fitted on the backtest, and daily and weekly forecasts with calibrated intervals."""
    if forecaster.options.folds < 3:
        raise ValueError(
            "Calibration needs three folds: one for the spread, one to learn from and one to test on"
        )
    backtest = Backtest(forecaster, fixed_method)
    forecast = ForwardForecast(backtest)

    @Once
    def get_multipliers() -> DataFrame:
        scores_df = stage(
            calibration.error_scores(backtest.selected_predictions), "error-scores"
        )
        return stage(
            calibration.band_multipliers(scores_df, backtest.origins), "multipliers"
        )

    def build_calibrated_forecast(scale: str) -> DataFrame:
        return calibration.apply_calibrated_intervals(
            forecast.daily, backtest.error_profile, get_multipliers(), scale
        )

    outputs = {
        f"{scale}_forecasts": partial(build_calibrated_forecast, scale)
        for scale in ("daily", "weekly")
    }
    return publish(
        forecaster.data.spark,
        output_dir,
        outputs | {"band_multipliers": get_multipliers},
        backtest.description,
    )
