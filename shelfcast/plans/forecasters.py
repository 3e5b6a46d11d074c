"""Forecaster implementations: a newly trained demand model, a saved model and a seasonal-naive baseline."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict
from datetime import date, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from shelfcast.concurrency import Once, run_named_in_parallel, run_in_parallel
from shelfcast.errors import DataValidationError
from shelfcast.operators import features, forecasting, history, model
from shelfcast.operators.rollout import Predictor
from shelfcast.plans.dataset import Dataset
from shelfcast.plans.feature_table import FeatureTable
from shelfcast.settings import BOOSTED_TREES, MOVING_AVERAGE, SEASONAL_NAIVE, RunOptions
from shelfcast.sources.runs import records
from shelfcast.sources.workspace import stage


class Forecaster(ABC):
    """Base class for forecasting a dataset from given origins. ``methods`` lists the methods a backtest can score."""

    methods: tuple[str, ...]

    def __init__(self, data: Dataset, options: RunOptions = RunOptions()):
        self.data = data
        self.options = options

    def histories(self, origins: Sequence[date], use_master: bool = True) -> DataFrame:
        data = self.data
        if origins and (
            data.end is None or max(origins) > data.end + timedelta(days=1)
        ):
            raise DataValidationError(
                "unknown_history", f"sales do not reach the day before {max(origins)}"
            )
        return history.build_sku_histories(
            data.sales, data.series, data.master if use_master else None, origins
        )

    def unsupported_skus(self, origins: Sequence[date]) -> DataFrame:
        return history.unsupported_skus(self.data.series, self.data.master, origins)

    def refuse_unsupported_skus(self, origins: Sequence[date]) -> None:
        """Raise if any SKU cannot be forecast. Used in strict mode."""
        unsupported_row = self.unsupported_skus(origins).first()
        if unsupported_row:
            raise DataValidationError(
                "unsupported_sku",
                f"{unsupported_row['sku']} has neither history nor category peers",
            )

    def state(self, horizons: Mapping[date, int], use_master: bool = True) -> DataFrame:
        state = history.build_origin_state(self.histories(list(horizons), use_master))
        return forecasting.with_horizons(state, horizons)

    def fit_audits(self, fit_kinds: Mapping[date, str]) -> list[dict[str, Any]]:
        """Return manifest records summarising the history available before each origin."""
        return sorted(
            records(model.build_fit_audit(self.data.series, fit_kinds)),
            key=lambda audit: audit["origin"],
        )

    @abstractmethod
    def paths(self, horizons: Mapping[date, int], use_master: bool = True) -> DataFrame:
        """Return one forecast path per origin and SKU. ``horizons`` maps each origin to its path length."""

    @abstractmethod
    def description(self) -> dict[str, Any]:
        """Return manifest metadata describing how the forecasts were made."""


class NaiveForecaster(Forecaster):
    """Seasonal-naive baseline that repeats each SKU's last week. It needs no training and is the benchmark to beat."""

    methods = (SEASONAL_NAIVE, MOVING_AVERAGE)

    def paths(self, horizons: Mapping[date, int], use_master: bool = True) -> DataFrame:
        return forecasting.forecast_naive_paths(self.state(horizons, use_master))

    def description(self) -> dict[str, Any]:
        return {"model_settings": None}


class TreeForecaster(Forecaster):
    """Forecasts recursively, one day at a time, with gradient-boosted trees."""

    methods = (BOOSTED_TREES, SEASONAL_NAIVE, MOVING_AVERAGE)

    @abstractmethod
    def predictors(self, origins: Collection[date]) -> dict[date, Predictor]:
        """Return a predictor for each origin that has a fitted model."""

    def paths(
        self,
        horizons: Mapping[date, int],
        use_master: bool = True,
        plan: DataFrame | None = None,
        **scenarios: str,
    ) -> DataFrame:
        """Like ``Forecaster.paths``, plus one path per named scenario, which may use a cleaned promotion ``plan``."""
        sku_levels = features.compute_sku_levels(self.data.sales, list(horizons))
        state = self.state(horizons, use_master).join(
            sku_levels, ["sku", "origin"], "left"
        )
        if plan is not None:
            state = forecasting.with_planned_promotions(state, plan, horizons)
        # Boosting runs short sequential stages that underutilise the cluster, so build the state concurrently.
        state, predictors = run_in_parallel(
            self.data.spark,
            partial(stage, state, "state"),
            partial(self.predictors, horizons),
        )
        return forecasting.forecast_recursive_paths(
            state, predictors, BOOSTED_TREES, self.options.horizon_days, **scenarios
        )

    def description(self) -> dict[str, Any]:
        return {
            "model_settings": asdict(self.options.model),
            "price_policy": "held at its last value before the origin",
            "promotion_policy": "none, except in a named scenario",
        }


class ModelForecaster(TreeForecaster):
    """Trains a model per origin. Features are built once, and each origin is fitted at most once."""

    def __init__(self, data: Dataset, options: RunOptions = RunOptions()):
        super().__init__(data, options)
        self.training_rows = FeatureTable(data)
        self._fits: dict[date, Once[model.FitResult]] = {}
        self._announcing = threading.Lock()
        self._fit_slots = threading.Semaphore(options.parallel_fits)

    @property
    def features(self) -> DataFrame:
        return self.training_rows.before(None)

    def _fit_groups(
        self, origins: Iterable[date]
    ) -> dict[date, model.MultiOriginTrainer]:
        trainers = {}
        for training_dfs in self.training_rows.by_table(origins):
            trainers |= dict.fromkeys(
                training_dfs,
                model.MultiOriginTrainer(
                    training_dfs, self.options.model, self.options.parallel_fits
                ),
            )
        return trainers

    def _fit(
        self, origin: date, get_trainers: Once[dict[date, model.MultiOriginTrainer]]
    ) -> model.FitResult:
        trainer = get_trainers()[origin]
        with self._fit_slots:
            return trainer.fit(origin)

    def expect(self, origins: Iterable[date]) -> None:
        """Register origins for lazy fitting. Origins registered together share one pass over the training data."""
        with self._announcing:
            new_origins = set(origins) - set(self._fits)
            get_trainers = Once(partial(self._fit_groups, new_origins))
            self._fits |= {
                origin: Once(partial(self._fit, origin, get_trainers))
                for origin in new_origins
            }

    def fit_at(self, origin: date) -> model.FitResult:
        """Return the fit trained only on sales before the origin."""
        self.expect([origin])
        return self._fits[origin]()

    def fit_all(self, origins: Iterable[date]) -> dict[date, model.FitResult]:
        fit_tasks = {origin: partial(self.fit_at, origin) for origin in origins}
        self.expect(fit_tasks)
        return run_named_in_parallel(
            self.data.spark, fit_tasks, self.options.parallel_fits
        )

    def predictors(self, origins: Collection[date]) -> dict[date, Predictor]:
        return {
            origin: model.extract_tree_ensemble(fit.trees)
            for origin, fit in self.fit_all(origins).items()
            if fit.trees
        }

    def fit_audits(self, fit_kinds: Mapping[date, str]) -> list[dict[str, Any]]:
        """Extend each audit of the available history with the data actually used for training."""
        fits = self.fit_all(fit_kinds)
        return [
            audit | fits[audit["origin"]].audit()
            for audit in super().fit_audits(fit_kinds)
        ]

    def save_model(self, origin: date | None, model_dir: str) -> dict[str, Any]:
        """Save an origin's model with the artifacts ``SavedModelForecaster`` needs, and return its fit audit."""
        fit = self.fit_at(origin) if origin else model.FitResult()
        self.training_rows.before(origin).select("sku").distinct().write.parquet(
            f"{model_dir}/skus"
        )
        model.save_model(self.data.spark, fit, self.options.model, model_dir)
        return {"origin": origin, **fit.audit()}

    def save_models(self, base_dir: str) -> list[dict[str, Any]]:
        """Call ``save_model`` for every registered origin, writing each to a subdirectory named by its date."""
        save_tasks = {
            origin: partial(self.save_model, origin, f"{base_dir}/{origin}")
            for origin in sorted(self._fits)
        }
        return list(run_named_in_parallel(self.data.spark, save_tasks).values())


class SavedModelForecaster(TreeForecaster):
    """Forecasts with a saved model from any origin after its last training date, without retraining."""

    def __init__(
        self, data: Dataset, model_dir: str, options: RunOptions = RunOptions()
    ):
        super().__init__(data, options)
        self._model_dir = model_dir
        self._card = model.read_model_card(data.spark, model_dir)
        self.trained_skus = data.spark.read.schema("sku STRING").parquet(
            f"{model_dir}/skus"
        )

    def histories(self, origins: Sequence[date], use_master: bool = True) -> DataFrame:
        training_end = self._card["fitted_max_date"]
        if (
            training_end
            and origins
            and min(origins) <= date.fromisoformat(training_end)
        ):
            raise DataValidationError(
                "origin_in_training", f"the model has seen sales up to {training_end}"
            )
        return super().histories(origins, use_master)

    def predictors(self, origins: Collection[date]) -> dict[date, Predictor]:
        gbt_model = model.load_model(self.data.spark, self._model_dir)
        return (
            dict.fromkeys(origins, model.extract_tree_ensemble(gbt_model))
            if gbt_model
            else {}
        )

    def description(self) -> dict[str, Any]:
        fit_metadata = {
            name: self._card[name] for name in ("fitted_rows", "fitted_max_date")
        }
        return {
            **super().description(),
            "model_settings": self._card["settings"],
            "model": self._model_dir,
            **fit_metadata,
        }
