"""Recursive multi-step forecasting, vectorized over the SKUs in each Arrow batch.

Each day's prediction is an input to the next, so a query plan would need one model stage per day. SKUs are
independent, so each task instead forecasts the full horizon for its own SKUs, with no shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from datetime import date, timedelta
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import expr, pandas_udf

from shelfcast.operators.features import FEATURES, LAGS

# Pickle this module by value so that executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps a matrix with one row per SKU and one column per entry of FEATURES to that day's demand.
Predictor = Callable[[np.ndarray], np.ndarray]

# Limit on split nodes times rows per batch, small enough to fit in the CPU cache.
_MAX_DECISIONS_PER_BATCH = 1 << 21


class TreeEnsemble(NamedTuple):
    """Fitted trees as flat node arrays, each root first. Leaves point to themselves and hold the weighted value."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int

    def _levels(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per depth, each node's offset from its root, a mask of the split nodes, and their indices.

        The next level lists all left children of the split nodes, followed by all right children.
        """
        nodes = roots = self.roots
        for _ in range(self.depth + 1):
            is_split = self.children[nodes, 0] != nodes
            yield nodes - roots, is_split, nodes[is_split]
            nodes = self.children[nodes[is_split]].T.ravel()
            roots = np.tile(roots[is_split], 2)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        """Predict by evaluating each distinct split condition once, then propagating the selected leaves bottom-up.

        This scans one byte per row, which is much faster than traversing each tree separately for each row.
        """
        offsets, split_masks, splits = zip(*self._levels())
        all_splits = np.concatenate(splits)
        offset_dtype = np.min_scalar_type(np.concatenate(offsets).max())
        conditions, condition_ids = np.unique(
            self.feature[all_splits] + 1j * self.threshold[all_splits],
            return_inverse=True,
        )
        thresholds = [
            conditions.imag[conditions.real == feature, None]
            for feature in range(features.shape[1])
        ]
        levels = list(
            zip(
                offsets,
                split_masks,
                np.split(condition_ids, np.cumsum(list(map(len, splits)))),
            )
        )
        predictions = []
        for batch in np.array_split(
            features, len(features) * len(all_splits) // _MAX_DECISIONS_PER_BATCH + 1
        ):
            goes_right = np.vstack(
                [
                    column > cutoffs
                    for column, cutoffs in zip(batch.T.copy(), thresholds)
                ]
            ).view(np.uint8)
            leaves = np.empty((0, len(batch)), offset_dtype)
            for level_offsets, is_split, level_condition_ids in reversed(levels):
                left, right = np.split(leaves, 2)
                leaves = np.full(
                    (len(level_offsets), len(batch)),
                    level_offsets.astype(offset_dtype)[:, None],
                )
                leaves[is_split] = (
                    left + (right - left) * goes_right[level_condition_ids]
                )
            predictions.append(
                self.value.take(leaves.T.copy() + self.roots).sum(axis=1)
            )
        return np.concatenate(predictions)


def predict_last_week_mean(features: np.ndarray) -> np.ndarray:
    """Predict the next day's demand as the seven-day moving average."""
    return features[:, FEATURES.index("roll_mean_7")]


def build_day_features(
    forecast_date: date,
    recent_units: np.ndarray,
    sku_code: np.ndarray,
    price: np.ndarray,
    promo: np.ndarray,
) -> np.ndarray:
    """Build the feature matrix for one day from each SKU's units sold over the preceding 28 days."""
    columns = {
        "sku_code": sku_code,
        "dow": forecast_date.weekday(),
        "month": forecast_date.month,
        "doy": forecast_date.timetuple().tm_yday,
        "is_weekend": forecast_date.weekday() >= 5,
        "promo": promo,
        "price": price,
        **{f"lag_{lag}": recent_units[:, -lag] for lag in LAGS},
        "roll_mean_7": recent_units[:, -7:].mean(axis=1),
        "roll_mean_28": recent_units.mean(axis=1),
        "roll_std_28": (recent_units - recent_units[:, :1]).std(axis=1, ddof=1),
    }
    return np.column_stack(np.broadcast_arrays(*(columns[name] for name in FEATURES)))


def predict_recursively(
    predict: Predictor,
    origin: date,
    recent_units: np.ndarray,
    sku_code: np.ndarray,
    price: np.ndarray,
    promo: np.ndarray,
) -> np.ndarray:
    """Predict one day per column of ``promo``, clipping each prediction at 0 and feeding it back as that day's sales."""
    lookback_days = recent_units.shape[1]
    units = np.hstack([recent_units, np.empty(promo.shape)])
    for step in range(promo.shape[1]):
        window = units[:, step : step + lookback_days]
        features = build_day_features(
            origin + timedelta(days=step), window, sku_code, price, promo[:, step]
        )
        units[:, step + lookback_days] = np.maximum(predict(features), 0)
    return units[:, lookback_days:]


def recursive_path(
    predictors: Mapping[date, Predictor], days: str, promo_steps: str
) -> Column:
    """Return an array column with each state row's forecast for ``days`` days, empty if its origin has no predictor.

    ``promo_steps`` is a SQL expression for an array of promotion days, as 0-based offsets from the origin.
    """

    def forecast_batch(batch: pd.DataFrame) -> pd.Series:
        forecasts = [np.empty(0)] * len(batch)
        to_forecast = batch.reset_index(drop=True).loc[lambda pdf: pdf["days"] > 0]
        for (origin, horizon), group in to_forecast.groupby(["origin", "days"]):
            if origin not in predictors:
                continue
            promo = np.zeros((len(group), horizon))
            steps = group["promoted"]
            promo[
                np.repeat(np.arange(len(group)), steps.map(len)),
                np.concatenate(steps.to_numpy()),
            ] = 1
            state = (
                np.stack(group["recent_units"]),
                group["sku_code"].to_numpy(),
                group["price"].to_numpy(),
            )
            for index, forecast in zip(
                group.index,
                predict_recursively(predictors[origin], origin, *state, promo),
            ):
                forecasts[index] = forecast
        return pd.Series(forecasts, dtype=object)

    inputs = f"""struct(
        origin, int({days}) AS days, recent_units, sku_code, last_price AS price,
        CAST({promo_steps} AS ARRAY<INT>) AS promoted)"""
    return pandas_udf(forecast_batch, "array<double>")(expr(inputs))
