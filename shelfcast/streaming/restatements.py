"""Incremental sales ingestion with last-write-wins semantics: the latest row received replaces earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.literals import exprs, is_in_dates
from shelfcast.functions.numbers import percent
from shelfcast.operators import folding
from shelfcast.settings import RECENT_DAYS, WEEK_DAYS
from shelfcast.sources.batch_tables import BucketedTable, BucketSpec
from shelfcast.sources.specs import SALES
from shelfcast.sources.workspace import SMALL_PAGE_OPTIONS, stage
from shelfcast.streaming.base import DEFAULT_SKU_BUCKETS, IncrementalJob
from shelfcast.streaming.lookups import (
    SKU_SLOT_EXPR,
    build_slot_range_filter,
    build_date_filter,
)

_MEASURE_COLUMNS = ("units_sold", "revenue", "price", "promotion")
_RESTATED_SCHEMA = """
    sku STRING, sale_date DATE, units_sold DOUBLE, revenue DOUBLE, price DOUBLE, promotion INT,
    first_received_at TIMESTAMP_NTZ, last_received_at TIMESTAMP_NTZ"""


def _to_versions(valid_df: DataFrame) -> DataFrame:
    return valid_df.selectExpr(
        *SALES.key,
        *_MEASURE_COLUMNS,
        "received_at AS first_received_at",
        "received_at AS last_received_at",
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each key. Ties are broken by the measures, so batch order has no effect."""
    if folding.is_large(versions):
        spec = folding.DedupSpec(
            SALES.key,
            order=["last_received_at", *_MEASURE_COLUMNS],
            lowest=["first_received_at"],
        )
        return folding.deduplicate_rows(
            versions.select(
                *SALES.key, *_MEASURE_COLUMNS, "first_received_at", "last_received_at"
            ),
            spec,
        )
    latest_expr = (
        f"max(struct(last_received_at, {', '.join(_MEASURE_COLUMNS)})) AS winner"
    )
    return (
        versions.groupBy("sale_date", "sku")
        .agg(*exprs(latest_expr, "min(first_received_at) AS first_received_at"))
        .selectExpr("*", "winner.*")
        .selectExpr(
            *SALES.key, *_MEASURE_COLUMNS, "first_received_at", "last_received_at"
        )
    )


def _get_latest_versions_with_slot(versions: DataFrame) -> DataFrame:
    return _get_latest_versions(versions).selectExpr("*", SKU_SLOT_EXPR)


def _filter_recent_days(versions: DataFrame) -> DataFrame:
    """Keep each SKU's last four weeks. Its latest date never decreases, so older days are safe to drop."""
    window_clause = (
        "OVER (PARTITION BY sku ORDER BY sale_date DESC ROWS UNBOUNDED PRECEDING)"
    )
    return (
        _get_latest_versions(versions)
        .selectExpr(
            "*",
            f"row_number() {window_clause} AS _place",
            f"first(sale_date) {window_clause} AS _last_date",
        )
        .where(
            f"_place <= {RECENT_DAYS} AND datediff(_last_date, sale_date) < {RECENT_DAYS}"
        )
        .drop("_place", "_last_date")
    )


class RestatedSales(IncrementalJob):
    """Upserts sales by SKU and day, so that late corrections overwrite earlier values."""

    spec = SALES

    def __init__(
        self, spark: SparkSession, folder: str, sku_buckets: int = DEFAULT_SKU_BUCKETS
    ):
        super().__init__(spark, folder)
        self.sales = BucketedTable(
            spark,
            f"{folder}/sales",
            _RESTATED_SCHEMA,
            BucketSpec("sku", sku_buckets, "sale_date"),
        )

    def merge_valid(self, valid_df: DataFrame, batch_id: int | str) -> None:
        self.sales.merge(
            batch_id, _get_latest_versions(_to_versions(valid_df)), _get_latest_versions
        )

    def backfill(self, raw_df: DataFrame, num_batches: int = 3) -> None:
        """Load historical data in batches of equal arrival-time intervals. A rerun skips completed batches."""
        min_ts, max_ts, row_count = raw_df.selectExpr(
            "min(received_at)", "max(received_at)", "count(*)"
        ).first()
        if min_ts is None:
            return
        boundaries = [
            f"TIMESTAMP_NTZ'{min_ts + (max_ts - min_ts) * i / num_batches}'"
            for i in range(1, num_batches)
        ]
        lower_bounds = [
            "true",
            *(f"received_at >= {boundary}" for boundary in boundaries),
        ]
        upper_bounds = [
            *(f"received_at < {boundary}" for boundary in boundaries),
            "true",
        ]
        # Batch IDs include a fingerprint of the input, so that it is reloaded if it has grown since the last run.
        fingerprint = f"{min_ts:%Y%m%d%H%M%S}-{max_ts:%Y%m%d%H%M%S}-{row_count}"
        for batch_number, (lower, upper) in enumerate(
            zip(lower_bounds, upper_bounds), start=1
        ):
            self.apply(
                raw_df.where(f"{lower} AND {upper}"),
                f"{fingerprint}-{batch_number}of{num_batches}",
            )

    def result(self) -> DataFrame:
        return self.sales.read()


class DemandState(IncrementalJob):
    """Maintains each SKU's last 28 days of demand for the next forecast. Missing days are never treated as zero."""

    spec = SALES

    def __init__(
        self, spark: SparkSession, folder: str, sku_buckets: int = DEFAULT_SKU_BUCKETS
    ):
        super().__init__(spark, folder)
        self.recent = BucketedTable(
            spark, f"{folder}/recent", _RESTATED_SCHEMA, BucketSpec("sku", sku_buckets)
        )

    def merge_valid(self, valid_df: DataFrame, batch_id: int | str) -> None:
        self.recent.merge(
            batch_id, _filter_recent_days(_to_versions(valid_df)), _filter_recent_days
        )

    def result(self) -> DataFrame:
        def aggregate_if_complete(agg_func: str, days: int) -> str:
            return f"IF(count_if(age < {days}) = {days}, {agg_func}(IF(age < {days}, units_sold, NULL)), NULL)"

        return (
            self.recent.read()
            .selectExpr(
                "*",
                "datediff(max(sale_date) OVER (PARTITION BY sku), sale_date) AS age",
            )
            .groupBy("sku")
            .agg(
                *exprs(
                    "max(sale_date) AS last_date",
                    "max_by(price, sale_date) AS last_price",
                    "int(count(*)) AS days_present",
                    f"{aggregate_if_complete('avg', WEEK_DAYS)} AS roll_mean_7",
                    f"{aggregate_if_complete('avg', RECENT_DAYS)} AS roll_mean_28",
                    f"{aggregate_if_complete('stddev_samp', RECENT_DAYS)} AS roll_std_28",
                )
            )
        )


class ForecastMonitor(IncrementalJob):
    """Tracks forecast error and bias per origin and SKU.

    The issued ``forecasts`` must be cleaned and not change for a given folder. Actuals are stored only for forecast
    dates. Both tables are sorted by SKU slot, and each batch reads and rescores only the SKUs and origins it affects.
    """

    spec = SALES

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        forecasts: DataFrame,
        sku_buckets: int = DEFAULT_SKU_BUCKETS,
    ):
        super().__init__(spark, folder)
        issued_df = forecasts.where("forecast_date >= origin").selectExpr(
            "origin",
            "sku",
            "forecast_date AS sale_date",
            "planned_units",
            SKU_SLOT_EXPR,
        )
        self._forecasts = stage(
            issued_df.orderBy("origin", "slot"), "issued", **SMALL_PAGE_OPTIONS
        )
        self._on_forecast_days = build_date_filter(self._forecasts, "sale_date")
        by_day, by_origin = (
            BucketSpec("sku", sku_buckets, column) for column in ("sale_date", "origin")
        )
        self.actuals = BucketedTable(
            spark,
            f"{folder}/actuals",
            f"{_RESTATED_SCHEMA}, slot INT",
            by_day,
            ["slot"],
        )
        scores_schema = """
            origin DATE, sku STRING, days_scored BIGINT,
            actual_units DOUBLE, forecast_units DOUBLE, absolute_error DOUBLE"""
        self.scores = BucketedTable(spark, f"{folder}/scores", scores_schema, by_origin)

    def merge_valid(self, valid_df: DataFrame, batch_id: int | str) -> None:
        if self.scores.has(batch_id):
            return
        join_keys = list(SALES.key)
        versions = stage(
            _get_latest_versions_with_slot(
                _to_versions(self._on_forecast_days(valid_df))
            ),
            "versions",
        )
        slot_filter = build_slot_range_filter(versions)
        issued_df = slot_filter(self._forecasts)
        candidate_forecasts_df = build_date_filter(versions, "sale_date")(issued_df)
        new_actuals_df = stage(
            versions.join(candidate_forecasts_df, join_keys, "left_semi"),
            "forecast-sales",
        )
        self.actuals.merge(batch_id, new_actuals_df, _get_latest_versions_with_slot)
        matched_forecasts_df = candidate_forecasts_df.join(
            new_actuals_df, join_keys, "left_semi"
        )
        affected_keys_df = stage(
            matched_forecasts_df.select("origin", "sku").distinct(), "touched"
        )
        origins = [
            origin
            for (origin,) in affected_keys_df.select("origin").distinct().collect()
        ]
        forecasts = issued_df.where(is_in_dates("origin", origins)).join(
            affected_keys_df, ["origin", "sku"], "left_semi"
        )
        updated_scores_df = (
            slot_filter(self.actuals.read(near=forecasts))
            .join(forecasts, join_keys)
            .groupBy("origin", "sku")
            .agg(
                *exprs(
                    "count(*) AS days_scored",
                    "round(sum(units_sold), 6) AS actual_units",
                    "round(sum(planned_units), 6) AS forecast_units",
                    "round(sum(abs(units_sold - planned_units)), 6) AS absolute_error",
                )
            )
        )
        unchanged_scores_df = self.scores.read(near=affected_keys_df).join(
            affected_keys_df, ["origin", "sku"], "left_anti"
        )
        self.scores.replace(
            batch_id, unchanged_scores_df.unionByName(updated_scores_df)
        )

    def result(self) -> DataFrame:
        return self.scores.read().selectExpr(
            "*",
            f"{percent('absolute_error', 'actual_units')} AS wape_pct",
            f"{percent('forecast_units - actual_units', 'actual_units')} AS bias_pct",
        )
