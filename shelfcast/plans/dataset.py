"""Cleaned tables for one set of extracts, used as the input to every batch job."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta
from enum import Enum
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfcast.concurrency import Once, shared_property, run_in_parallel
from shelfcast.operators import cleaning, joins, series, stock
from shelfcast.sources.extracts import Extracts, load_extracts
from shelfcast.sources.specs import (
    CALENDAR,
    EXTRACTS,
    MASTER,
    SALES,
    SNAPSHOTS,
    TableSpec,
)
from shelfcast.sources.workspace import stage, stage_with_metrics

# Metrics observed while staging each deduplicated extract, in addition to ``rows`` and ``conflicts``.
_OBSERVED_METRICS = {
    MASTER: {
        "negative_margin_skus": "count_if(NOT in_conflict AND cost_price > selling_price)"
    },
    SNAPSHOTS: {
        "latest_snapshot": "max(IF(in_conflict, NULL, snapshot_date))",
        "working_days": stock.required_horizon(
            "max(IF(in_conflict, NULL, lead_time_days))"
        ),
    },
}

# Target rows per sort task. Sorting this many daily rows takes about 150 MB.
_SORTED_TASK_ROWS = 1 << 20


class SalesUsage(Enum):
    """How much of the cleaned sales data a job reuses, which determines how much is materialised."""

    WHOLE_ROWS = "every column"
    FIGURES = "the required columns"
    PROFILE = "only each SKU's series profile"


class Dataset:
    """Cleaned tables and the dates derived from them, each computed lazily and then reused.

    Parsing is the most expensive step of most jobs, so each extract is parsed once into a staging table. A missing
    extract is treated as an empty table.
    """

    def __init__(
        self, extracts: Extracts, sales_use: SalesUsage = SalesUsage.WHOLE_ROWS
    ):
        self.extracts = extracts
        self.spark = extracts.spark
        self._sales_use = sales_use
        self._staged = {spec: Once(partial(self._stage, spec)) for spec in EXTRACTS}

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        wanted: Sequence[TableSpec] = EXTRACTS,
        allow_partial: bool = False,
        sales_use: SalesUsage = SalesUsage.WHOLE_ROWS,
    ) -> Dataset:
        """Read the requested extracts from a folder and clean them."""
        return cls(
            load_extracts(spark, folder, wanted, allow_partial), sales_use
        ).cleaned()

    def cleaned(self) -> Dataset:
        """Eagerly clean all extracts in parallel."""
        non_sales_tasks = (
            self._staged[spec] for spec in self.extracts.present if spec is not SALES
        )
        run_in_parallel(self.spark, lambda: self.end, *non_sales_tasks)
        return self

    def _stage(self, spec: TableSpec) -> tuple[DataFrame, dict[str, Any]]:
        with_text = spec is not SALES or self._sales_use is SalesUsage.WHOLE_ROWS
        return cleaning.stage_deduplicated(
            self.extracts.raw(spec), spec, with_text, **_OBSERVED_METRICS.get(spec, {})
        )

    def _resolved(self, spec: TableSpec) -> DataFrame:
        if (
            not self.has(spec)
            or spec is SALES
            and self._sales_use is SalesUsage.PROFILE
        ):
            return cleaning.deduplicate_by_key(self.extracts.raw(spec), spec)
        return self._staged[spec]()[0]

    def figures(self, spec: TableSpec) -> dict[str, Any]:
        return self._staged[spec]()[1]

    def clean(self, spec: TableSpec) -> DataFrame:
        return cleaning.drop_conflicts(self._resolved(spec), spec)

    def clean_row_count(self, spec: TableSpec) -> int:
        return (
            self.figures(spec)["rows"] - self.figures(spec)["conflicts"]
            if self.has(spec)
            else 0
        )

    @property
    def sorting_tasks(self) -> int | None:
        """The partition count needed to sort sales and snapshots by SKU without spilling, if one per core is too few.

        Spark would size partitions by compressed bytes, about a tenth of the sort's memory use. The count is never
        below ``spark.sql.shuffle.partitions``, or a downstream join might reshuffle the sales to reach that number.
        """
        required_partitions = math.ceil(
            sum(map(self.clean_row_count, (SALES, SNAPSHOTS))) / _SORTED_TASK_ROWS
        )
        shuffle_partitions = self._usual_tasks
        return (
            max(required_partitions, shuffle_partitions)
            if required_partitions
            > min(self.spark.sparkContext.defaultParallelism, shuffle_partitions)
            else None
        )

    @property
    def _usual_tasks(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def has(self, spec: TableSpec) -> bool:
        return spec in self.extracts.tables

    def conflicting_keys(self, spec: TableSpec) -> DataFrame:
        return self._resolved(spec).where("in_conflict").select(*spec.key)

    @shared_property
    def sales(self) -> DataFrame:
        return self.clean(SALES)

    @shared_property
    def master(self) -> DataFrame:
        return self.clean(MASTER)

    @shared_property
    def calendar(self) -> DataFrame:
        return self.clean(CALENDAR)

    @shared_property
    def snapshots(self) -> DataFrame:
        return self.clean(SNAPSHOTS)

    @shared_property
    def _profile(self) -> tuple[DataFrame, dict[str, Any]]:
        return stage_with_metrics(
            series.build_series_profile(self.sales), "series", end="max(last_date)"
        )

    @property
    def end(self) -> date | None:
        """The latest date in the cleaned sales."""
        return self._profile[1]["end"]

    @property
    def observed_skus(self) -> int:
        return self._profile[1]["rows"]

    @property
    def next_origins(self) -> list[date]:
        """A list containing the day after the last sale, or an empty list if there are no sales."""
        return [self.end + timedelta(days=1)] if self.end else []

    @shared_property
    def series(self) -> DataFrame:
        """One row per SKU in the cleaned sales, with its date range, revenue and ``in_panel`` flag."""
        return series.with_panel_flag(self._profile[0], self.end)

    @property
    def panel(self) -> DataFrame:
        return self.sales.join(self.held_skus.select("sku"), "sku", "left_anti")

    def panel_by_sku(self, num_partitions: int) -> DataFrame:
        """Repartition the ``panel`` by SKU. A large sales table is shuffled once, however many SKUs are held."""
        if num_partitions < self._usual_tasks:
            # A join on this few partitions would be reshuffled to spark.sql.shuffle.partitions.
            return self.panel.repartition(num_partitions, "sku")
        # Spark would push an anti-join below the repartition, adding a second shuffle unless it is broadcast.
        held = (
            self.held_skus.selectExpr("sku", "true AS _held")
            .repartition(num_partitions, "sku")
            .hint("shuffle_hash")
        )
        flagged_sales = self.sales.repartition(num_partitions, "sku").join(
            held, "sku", "left"
        )
        return flagged_sales.where("_held IS NULL").drop("_held")

    @shared_property
    def held_skus(self) -> DataFrame:
        """SKUs excluded from the panel. Staged so Spark knows their size and can broadcast them to avoid a shuffle."""
        return stage(self.series.where("NOT in_panel").drop("in_panel"), "held")

    @property
    def held_sales(self) -> DataFrame:
        return self.sales.join(self.held_skus.select("sku"), "sku", "left_semi")

    @shared_property
    def launches(self) -> dict[date, int]:
        """The number of panel SKUs by first sales date."""
        return dict(
            self.series.where("in_panel").groupBy("first_date").count().collect()
        )

    @property
    def panel_start(self) -> date | None:
        return min(self.launches, default=None)

    @property
    def unmatched_inventory(self) -> DataFrame:
        """Snapshots with no matching product record. Empty if the master extract is missing."""
        if not self.has(MASTER):
            return self.snapshots.where("false")
        return joins.unmatched_inventory(self.snapshots, self.master)

    @shared_property
    def unmatched_skus(self) -> int:
        return self.unmatched_inventory.select("sku").distinct().count()

    @shared_property
    def eligible(self) -> DataFrame:
        return stock.filter_eligible_snapshots(
            self.snapshots, self.series, self.master, self.end
        )

    @shared_property
    def review_horizons(self) -> dict[date, int]:
        return stock.review_horizons(self.eligible)

    @property
    def review_date(self) -> date | None:
        """The latest date with an eligible snapshot for stock review."""
        return max(self.review_horizons, default=None)
