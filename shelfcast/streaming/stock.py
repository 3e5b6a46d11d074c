"""Incremental stock jobs: the latest inventory position per SKU, and alerts for readings that breach thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfcast.functions.literals import string
from shelfcast.operators import policy
from shelfcast.sources.batch_tables import AppendOnlyTable, BucketedTable, BucketSpec
from shelfcast.sources.specs import SNAPSHOTS
from shelfcast.sources.workspace import stage
from shelfcast.streaming.base import DEFAULT_SKU_BUCKETS, IncrementalJob
from shelfcast.streaming.lookups import build_date_filter

_READING_SCHEMA = """
    sku STRING, snapshot_date DATE, received_at TIMESTAMP_NTZ,
    current_stock DOUBLE, on_order DOUBLE, lead_time_days INT"""
_ALERT_KEY = ("sku", "snapshot_date", "on_hand", "on_order")
_ALERT_SCHEMA = """
    sku STRING, snapshot_date DATE, on_hand DOUBLE, on_order DOUBLE,
    reorder_point DOUBLE, stockout_gap DOUBLE, excess_units DOUBLE, flag STRING"""


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    latest_expr = "max(struct(snapshot_date, received_at, current_stock, on_order, lead_time_days)) AS latest"
    return readings.groupBy("sku").agg(expr(latest_expr)).select("sku", "latest.*")


class LatestStock(IncrementalJob):
    """Maintains the latest reading per SKU. Corrections overwrite it; late-arriving older readings do not."""

    spec = SNAPSHOTS

    def __init__(
        self, spark: SparkSession, folder: str, sku_buckets: int = DEFAULT_SKU_BUCKETS
    ):
        super().__init__(spark, folder)
        self.positions = BucketedTable(
            spark,
            f"{folder}/positions",
            _READING_SCHEMA,
            BucketSpec("sku", sku_buckets),
        )

    def merge_valid(self, valid_df: DataFrame, batch_id: int | str) -> None:
        self.positions.merge(
            batch_id, _get_latest_readings(valid_df), _get_latest_readings
        )

    def result(self) -> DataFrame:
        return self.positions.read().selectExpr(
            "sku",
            "snapshot_date",
            "current_stock AS on_hand",
            "on_order",
            "lead_time_days",
            "current_stock + on_order AS inventory_position",
            "received_at",
        )


class StockAlerts(IncrementalJob):
    """Appends one alert per distinct reading that is understocked or overstocked under the planner's stock policy.

    Conflicting readings are evaluated independently, and alerts are never retracted.
    """

    spec = SNAPSHOTS

    def __init__(self, spark: SparkSession, folder: str, policy_df: DataFrame):
        super().__init__(spark, folder)
        limits_df = policy.apply_policy_at_level(
            policy.filter_valid_policy_rows(policy_df)
        ).select("sku", "reorder_point", "demand_60d")
        self._limits = stage(limits_df, "limits")
        self.alerts = AppendOnlyTable(spark, f"{folder}/alerts", _ALERT_SCHEMA)

    def merge_valid(self, valid_df: DataFrame, batch_id: int | str) -> None:
        readings = valid_df.select(
            "sku", "snapshot_date", "current_stock", "on_order"
        ).distinct()
        breaches_df = (
            policy.with_risk_flag(readings.join(self._limits, "sku"))
            .where(f"flag != {string(policy.HEALTHY)}")
            .withColumnRenamed("current_stock", "on_hand")
            .selectExpr(
                *_ALERT_KEY, "reorder_point", "stockout_gap", "excess_units", "flag"
            )
        )
        existing_alerts_df = build_date_filter(valid_df, "snapshot_date")(
            self.alerts.read()
        )
        self.alerts.append(
            batch_id,
            breaches_df.join(existing_alerts_df, list(_ALERT_KEY), "left_anti"),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
