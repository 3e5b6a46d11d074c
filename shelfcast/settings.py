"""Planning constants shared by all jobs, and user-configurable options."""

from __future__ import annotations

from dataclasses import dataclass

# Forecasting parameters, in days unless the name says otherwise.
WEEK_DAYS = 7
HORIZON_DAYS = 56
MAX_HORIZON_DAYS = 366
RECENT_DAYS = 28
LEVEL_HALF_LIFE_DAYS = 28
MIN_HISTORY_DAYS = 56
MIN_TRAINING_ROWS = 30
BACKTEST_FOLDS = 3
BAND_COVERAGE_PCT = 95
BAND_Z = 1.96

# Stock policy parameters. Z is the standard normal quantile of each supported service level.
SERVICE_LEVEL_Z = {0.90: 1.2816, 0.95: 1.6449, 0.97: 1.8808, 0.99: 2.3263}
DEFAULT_SERVICE_LEVEL = 0.95
REVIEW_PERIOD_DAYS = 7
OVERSTOCK_COVER_DAYS = 60
MAX_LEAD_TIME_DAYS = MAX_HORIZON_DAYS - REVIEW_PERIOD_DAYS

# Forecasting method labels, as they appear in output tables.
BOOSTED_TREES = "GBT"
SEASONAL_NAIVE = "Seasonal naive"
MOVING_AVERAGE = "Moving average (28d)"
CATEGORY_FALLBACK = "category mean fallback"
OWN_HISTORY_FALLBACK = "own-history mean fallback"
UNSUPPORTED = "unsupported"

NO_CATEGORY = "Category unavailable"


def check_horizon(days: int) -> None:
    if not 1 <= days <= MAX_HORIZON_DAYS:
        raise ValueError(f"A horizon of {days} days is outside 1 to {MAX_HORIZON_DAYS}")


def check_service_level(level: float) -> None:
    if level not in SERVICE_LEVEL_Z:
        raise ValueError(
            f"Service level {level} is not supported; use one of {sorted(SERVICE_LEVEL_Z)}"
        )


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for the gradient-boosted tree demand model.

    The model trains on all rows with their exact features, regardless of its size. Spark makes one pass over the
    training data per tree level, so the default uses fewer trees and a higher learning rate than ``FULL_SIZE_MODEL``.
    """

    trees: int = 30
    learning_rate: float = 0.2
    max_depth: int = 5
    min_rows_per_leaf: int = 30
    row_sampling: float = 1.0
    feature_sampling: float = 1.0
    split_candidates: int = 255
    seed: int = 42


FULL_SIZE_MODEL = ModelSettings(
    trees=600, learning_rate=0.03, row_sampling=0.8, feature_sampling=0.8
)


@dataclass(frozen=True)
class RunOptions:
    """Options for a single job run.

    ``strict`` fails the job on data that would otherwise be quarantined or excluded. ``currency`` only labels
    monetary values: it is never inferred and no conversion is applied. ``parallel_fits`` is the number of models
    trained concurrently, each with its own cached copy of the training data. With ``keep_models``, a planning run
    saves the model for each forecast origin alongside its tables.
    """

    strict: bool = False
    currency: str | None = None
    service_level: float = DEFAULT_SERVICE_LEVEL
    horizon_days: int = HORIZON_DAYS
    folds: int = BACKTEST_FOLDS
    model: ModelSettings = ModelSettings()
    parallel_fits: int = 4
    keep_models: bool = False

    def __post_init__(self) -> None:
        check_service_level(self.service_level)
        check_horizon(self.horizon_days)
        if self.folds < 1 or self.parallel_fits < 1:
            raise ValueError("folds and parallel_fits must be at least 1")
