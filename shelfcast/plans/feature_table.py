"""Training data, bucketed by SKU and sorted once so that model fits need no further shuffle or sort."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable
from datetime import date, timedelta
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame

from shelfcast.concurrency import Once
from shelfcast.functions.literals import day
from shelfcast.operators import features, model
from shelfcast.plans.dataset import Dataset
from shelfcast.sources.workspace import stage_bucketed


class FeatureTable:
    """Bucketed training features. A fit reads one bucket per task, and the only shuffle is the repartition by SKU.

    Spark samples training rows by position, so a model depends on the physical layout. The bucket count is therefore
    derived only from rows *before* the origin, so later sales cannot affect it. It grows in steps large enough that a
    job's origins share one table, or two if they straddle a step.
    """

    def __init__(self, data: Dataset):
        self._data = data
        self._usual_tasks = int(data.spark.conf.get("spark.sql.shuffle.partitions"))
        self._by_buckets: dict[int, Once[DataFrame]] = {}

    def _buckets_through(self, cutoff_ordinal: int) -> int:
        """Return the bucket count for the training rows up to and including the given date ordinal."""
        training_days = {
            launch: cutoff_ordinal - launch.toordinal() + 1 - max(features.LAGS)
            for launch in self._data.launches
        }
        row_count = sum(
            sku_count * max(training_days[launch], 0)
            for launch, sku_count in self._data.launches.items()
        )
        return model.choose_training_task_count(row_count, self._usual_tasks)

    def _lay_out(self, buckets: int) -> DataFrame:
        panel = self._data.panel_by_sku(buckets)
        if end_date := self._data.end:
            cutoff_ordinal = (
                bisect_right(
                    range(end_date.toordinal() + 1), buckets, key=self._buckets_through
                )
                - 1
            )
            panel = panel.where(f"sale_date <= {day(date.fromordinal(cutoff_ordinal))}")
        return stage_bucketed(
            features.build_feature_frame(panel), "features", buckets, "sku", "sale_date"
        )

    def _last_day(self, origin: date | None) -> date:
        end_date = self._data.end or date.min
        return min(end_date, origin - timedelta(days=1)) if origin else end_date

    def before(self, origin: date | None) -> DataFrame:
        """Return the training rows before ``origin``, or all rows if it is None."""
        cutoff_date = self._last_day(origin)
        buckets = self._buckets_through(cutoff_date.toordinal())
        table = self._by_buckets.setdefault(
            buckets, Once(partial(self._lay_out, buckets))
        )()
        return table.where(f"sale_date <= {day(cutoff_date)}")

    def by_table(self, origins: Iterable[date]) -> list[dict[date, DataFrame]]:
        """Return the training rows ``before`` each origin, grouped by the bucketed table they read."""
        groups = groupby(
            sorted(origins),
            lambda origin: self._buckets_through(self._last_day(origin).toordinal()),
        )
        return [
            {origin: self.before(origin) for origin in group} for _, group in groups
        ]
