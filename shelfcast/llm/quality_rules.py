"""Interpretable quality rules, learned from labelled documents as a decision list.

Training uses sequential covering with reduced-error pruning (Cohen, 1995): grow a conjunction of thresholds on two
thirds of the remaining documents, prune it on the other third, remove the documents it covers, and repeat. The list
is applied as a single ``CASE`` expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfcast.functions.literals import case_when
from shelfcast.llm.statistics import FEATURE_COLUMNS, collect_labelled_sample

# Fixed rules evaluated before the learned ones. They reject documents that are too short or too repetitive.
BASE_RULES = ("n_words < 10", "100 * n_repeat_words > 20 * n_words")
_BASE_FAILURE_CONDITION = " OR ".join(BASE_RULES)


@dataclass(frozen=True)
class RuleLearningSettings:
    """A rule must reject at least ``min_rejected`` bad documents with a precision of at least ``min_precision``.

    Rules are learned on a sample of at most ``max_training_rows`` labelled documents.
    """

    max_conditions: int = 4
    min_rejected: int = 2
    min_precision: float = 0.8
    max_training_rows: int = 100_000


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


class Rule(NamedTuple):
    """Rejects documents that match all conditions. Counts exclude training documents covered by earlier rules."""

    conditions: tuple[Condition, ...]
    bad_rejected: int
    good_rejected: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


class _Examples(NamedTuple):
    features: Sequence[str]
    matrix: np.ndarray
    is_bad: np.ndarray

    def where(self, mask: np.ndarray) -> _Examples:
        return _Examples(self.features, self.matrix[mask], self.is_bad[mask])

    def meet(self, conditions: Sequence[Condition]) -> np.ndarray:
        mask = np.ones(len(self.is_bad), bool)
        for feature, above, threshold in conditions:
            mask &= (self.matrix[:, self.features.index(feature)] > threshold) == above
        return mask

    def bad_and_good(self, conditions: Sequence[Condition]) -> tuple[int, int]:
        is_bad = self.is_bad[self.meet(conditions)]
        return int(is_bad.sum()), int((~is_bad).sum())


def _round_midpoint(low: float, high: float) -> float:
    """Return a value near the midpoint of ``low`` and ``high``, rounded to as few decimal places as possible."""
    midpoint = (low + high) / 2
    rounded = (round(midpoint, decimals) for decimals in range(16))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) < (high - low) / 4 and value < high
        ),
        low,
    )


def _find_best_condition(examples: _Examples) -> Condition | None:
    """Return the condition with the highest FOIL information gain, breaking ties by the widest relative gap."""
    best_condition, best_score = None, (0.0, np.inf)
    total_bad = examples.is_bad.sum()
    total_rows = len(examples.is_bad)
    for feature, column in zip(examples.features, examples.matrix.T):
        values, inverse, counts = np.unique(
            column, return_inverse=True, return_counts=True
        )
        if len(values) < 2:
            continue
        bad_below = np.bincount(inverse, examples.is_bad).cumsum()[:-1]
        rows_below = counts.cumsum()[:-1]
        for above, n_bad, n_rows in (
            (True, total_bad - bad_below, total_rows - rows_below),
            (False, bad_below, rows_below),
        ):
            gain = n_bad * np.log2(
                np.maximum(n_bad, 1) * total_rows / (n_rows * total_bad)
            )
            low, high = values[gain.argmax() :][:2].tolist()
            if (
                score := (gain.max(), (high - low) / (abs(high) + abs(low)))
            ) > best_score:
                best_condition = Condition(feature, above, _round_midpoint(low, high))
                best_score = score
    return best_condition


def _grow(examples: _Examples, max_conditions: int) -> list[Condition]:
    conditions: list[Condition] = []
    while len(conditions) < max_conditions and (
        condition := _find_best_condition(examples)
    ):
        conditions.append(condition)
        examples = examples.where(examples.meet([condition]))
    return conditions


def _prune_rule(conditions: list[Condition], holdout: _Examples) -> list[Condition]:
    """Return the shortest rule prefix with the best holdout accuracy, or an empty list if none beats having no rule."""
    margins = [
        np.subtract(*holdout.bad_and_good(conditions[:size]))
        for size in range(1, len(conditions) + 1)
    ]
    return conditions[: np.argmax([0, *margins])]


def fit_sequential_covering(
    matrix: np.ndarray,
    is_good: np.ndarray,
    features: Sequence[str],
    settings: RuleLearningSettings,
) -> list[Rule]:
    """Add rules until the next one fails on the holdout set or misses the coverage or precision threshold."""
    remaining = _Examples(features, matrix, ~is_good)
    rules = []
    while remaining.is_bad.sum() >= max(settings.min_rejected, 2):
        rank_in_class = np.where(
            remaining.is_bad, remaining.is_bad.cumsum(), (~remaining.is_bad).cumsum()
        )
        is_holdout = rank_in_class % 3 == 2
        unpruned = _grow(remaining.where(~is_holdout), settings.max_conditions)
        conditions = _prune_rule(unpruned, remaining.where(is_holdout))
        n_bad, n_good = remaining.bad_and_good(conditions)
        if not conditions or n_bad < max(
            settings.min_rejected, settings.min_precision * (n_bad + n_good)
        ):
            break
        rules.append(Rule(tuple(conditions), n_bad, n_good))
        remaining = remaining.where(~remaining.meet(conditions))
    return rules


def learn_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    settings: RuleLearningSettings = RuleLearningSettings(),
    features: Sequence[str] = FEATURE_COLUMNS,
) -> list[Rule]:
    """Learn rules that reject documents with ``labels.quality`` 0, training on those that pass the base rules.

    See ``collect_labelled_sample`` for label edge cases. Returns no rules unless both classes are present.
    """
    passing_df = statistics.where(f"NOT ({_BASE_FAILURE_CONDITION})")
    return fit_sequential_covering(
        *collect_labelled_sample(
            passing_df, labels, features, settings.max_training_rows
        ),
        features,
        settings,
    )


def with_rule_verdicts(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed``, ``failed_rule`` (the first matching base or learned rule, as SQL) and ``kept``.

    Null or empty text fails the base rules. A value equal to a learned threshold does not count as above it.
    """
    failed_rule = expr(
        case_when(
            {condition: condition for condition in (*BASE_RULES, *map(str, rules))}
        )
    )
    return statistics.withColumns(
        {
            "base_failed": expr(_BASE_FAILURE_CONDITION),
            "failed_rule": failed_rule,
            "kept": failed_rule.isNull(),
        }
    )
