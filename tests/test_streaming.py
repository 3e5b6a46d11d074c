"""Tests that incremental jobs match the batch result regardless of row order, micro-batch boundaries and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import clean_rows
from shelfcast.queries.statements import build_query_sql
from shelfcast.sources.batch_tables import AppendOnlyTable, BucketedTable, BucketSpec
from shelfcast.sources.extracts import read_table
from shelfcast.sources.specs import MASTER, PLANNER_FORECASTS, POLICY_SHEET, SALES
from shelfcast.streaming.base import TriggerSettings
from shelfcast.streaming.ledger import CategoryDemand, SalesLedger
from shelfcast.streaming.restatements import DemandState, ForecastMonitor, RestatedSales
from shelfcast.streaming.stock import LatestStock, StockAlerts
from tests import shop
from tests.background import started
from tests.comparison import assert_same_table, run_sql
from tests.metrics import measured

# Maps the name of each job's reference SQL query to its job class and static table spec.
JOBS = {
    "stream_sales_ingest": (SalesLedger, None),
    "stream_category_demand": (CategoryDemand, MASTER),
    "sales_restatement_merge": (RestatedSales, None),
    "stream_demand_state": (DemandState, None),
    "stream_forecast_monitor": (ForecastMonitor, PLANNER_FORECASTS),
    "stream_latest_stock": (LatestStock, None),
    "stream_stock_alerts": (StockAlerts, POLICY_SHEET),
}


@pytest.fixture(scope="module")
def restarted_jobs(spark, odd_shop_dir, tmp_path_factory):
    """Run each job on three micro-batches of shuffled rows, restarting it before the last one."""
    root = tmp_path_factory.mktemp("streams")

    def run_job(name):
        job_class, static_spec = JOBS[name]
        static_dfs = (
            [read_table(spark, odd_shop_dir, static_spec)] if static_spec else []
        )
        static_dfs = (
            static_dfs
            if static_spec is POLICY_SHEET
            else [clean_rows(df, static_spec) for df in static_dfs]
        )
        rows = shop.odd_shop()[job_class.spec.name]
        random.Random(name).shuffle(rows)
        landing_dir = root / f"{name}-landing"
        landing_dir.mkdir()
        for file_indices in ([0, 1], [2]):
            for i in file_indices:
                pq.write_table(
                    shop.table(job_class.spec.name, rows[i::3]),
                    landing_dir / f"{i}.parquet",
                )
            job = job_class(spark, str(root / name), *static_dfs)
            job.follow(
                str(landing_dir), TriggerSettings(files_per_batch=1)
            ).awaitTermination()
        return job

    with started(run_job, JOBS) as jobs:
        yield jobs


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_row_order_batching_and_restarts(
    restarted_jobs, odd_shop_dir, name
):
    assert_same_table(
        restarted_jobs[name].result().result(),
        run_sql(odd_shop_dir, build_query_sql(name)),
    )


def test_each_invalid_row_is_quarantined_once(restarted_jobs, odd_shop_dir):
    expected = run_sql(
        odd_shop_dir,
        f"SELECT * FROM ({build_query_sql('invalid_rows')}) WHERE source_table = 'sales_daily'",
    )
    assert_same_table(
        restarted_jobs["stream_sales_ingest"].result().quarantine.read().drop("cells"),
        expected,
    )


@pytest.mark.parametrize("table", ["totals", "ledger"])
def test_late_conflict_is_retracted_when_batch_is_retried_after_write_failure(
    spark, tmp_path, monkeypatch, table
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    master_df = clean_rows(
        shop.frame(spark, MASTER.name, [shop.product("A"), shop.product("B", "Toys")]),
        MASTER,
    )
    job = CategoryDemand(spark, str(tmp_path / "job"), master_df)
    pq.write_table(
        shop.table(SALES.name, [shop.sale_row("A", 0, 1), shop.sale_row("B", 0, 2)]),
        landing_dir / "1.parquet",
    )
    job.follow(str(landing_dir)).awaitTermination()
    assert job.result().count() == 2

    late_rows = [
        shop.sale_row("A", 0, 1, late_by=120),
        shop.sale_row("B", 0, 3, late_by=120),
    ]
    pq.write_table(shop.table(SALES.name, late_rows), landing_dir / "2.parquet")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(getattr(job, table), "replace", lambda *_: 1 / 0)
        job.follow(str(landing_dir)).awaitTermination()
    job.follow(str(landing_dir)).awaitTermination()
    assert job.result().collect() == [("Tools", shop.day(0), 1, 1, 5)]
    assert [row.copies for row in job.ledger.read().collect()] == [2, 2]


def test_retracting_large_amounts_leaves_no_rounding_error(spark, tmp_path):
    job = CategoryDemand(
        spark, str(tmp_path), clean_rows(shop.frame(spark, MASTER.name, []), MASTER)
    )
    units_by_sku = {"A": 0.1, "B": 123456789012.7, "C": 1e300}
    job.apply(
        shop.frame(
            spark,
            SALES.name,
            [shop.sale_row(sku, 0, units) for sku, units in units_by_sku.items()],
        ),
        1,
    )
    assert job.result().first().units == pytest.approx(1e300)
    job.apply(
        shop.frame(
            spark, SALES.name, [shop.sale_row("B", 0, 1), shop.sale_row("C", 0, 1)]
        ),
        2,
    )
    assert job.result().first()[2:] == (1, 0.1, 0.5)


@pytest.mark.parametrize("job_class", [CategoryDemand, ForecastMonitor])
def test_small_late_batch_reads_only_affected_partitions(spark, tmp_path, job_class):
    stored_row_count = 600_000
    sku_days_df = spark.range(stored_row_count).selectExpr(
        "'S' || (id DIV 120) AS sku", "int(id % 120) AS number"
    )
    history_df = sku_days_df.selectExpr(
        "sku",
        "string(date_add('2024-01-01', number)) AS sale_date",
        "'1' AS units_sold",
        "'5' AS revenue",
        "'5' AS price",
        "'0' AS promotion",
        "TIMESTAMP_NTZ'2024-05-01' AS received_at",
    )
    static_df = (
        sku_days_df.selectExpr("sku", "'Tools' AS category").distinct()
        if job_class is CategoryDemand
        else (
            sku_days_df.selectExpr(
                "date_add('2024-01-01', number - number % 30) AS origin",
                "sku",
                "date_add('2024-01-01', number) AS forecast_date",
                "1D AS planned_units",
            )
        )
    )
    job = job_class(spark, str(tmp_path), static_df)
    job.apply(history_df, "history")
    with measured(spark) as metrics:
        job.apply(
            shop.frame(spark, SALES.name, [shop.sale_row("S7", 3, 9, late_by=200)]),
            "late",
        )
    assert 0 < metrics.rows_read < stored_row_count / 10
    changed_row_filter = (
        "skus = 4999"
        if job_class is CategoryDemand
        else "absolute_error = 8 AND days_scored = 30"
    )
    assert job.result().where(changed_row_filter).count() == 1


def test_backfill_is_idempotent(spark, tmp_path):
    rows = [
        *shop.sales("A", [1, 2, 3]),
        shop.sale_row("A", 0, 9, late_by=5),
        shop.sale_row("A", 1, -1),
    ]
    raw_df = shop.frame(spark, SALES.name, rows)
    job = RestatedSales(spark, str(tmp_path))
    assert job.result().count() == 0
    job.backfill(raw_df)
    job.backfill(raw_df)
    assert [row.units_sold for row in job.result().orderBy("sale_date").collect()] == [
        9,
        2,
        3,
    ]
    assert (job.quarantine.read().count(), len(job.sales.finished())) == (1, 3)


def counter(spark, table_dir, buckets=4):
    return BucketedTable(
        spark, str(table_dir), "id BIGINT, seen BIGINT", BucketSpec("id", buckets)
    )


def merge_id_counts(spark, table, batch_id, num_ids):
    updates_df = spark.range(num_ids).selectExpr("id", "1L AS seen")
    table.merge(
        batch_id,
        updates_df,
        lambda df: df.groupBy("id").agg(F.sum("seen").alias("seen")),
    )


def test_merge_rewrites_only_affected_buckets_and_is_idempotent(spark, tmp_path):
    table = counter(spark, tmp_path / "with, odd name")
    merge_id_counts(spark, table, "z-first", 40)
    snapshot_df = table.read()
    for batch_id in ("a-second", "z-first", "a-second"):
        merge_id_counts(spark, table, batch_id, 1)
    assert dict(table.read().collect()) == {0: 2} | dict.fromkeys(range(1, 40), 1)
    assert (
        len(list(tmp_path.glob("*/*.a-second.*/bucket=*"))),
        len(table.superseded()),
    ) == (1, 1)
    assert dict(snapshot_df.collect()) == dict.fromkeys(range(40), 1)
    with pytest.raises(ValueError, match="8 buckets"):
        counter(spark, tmp_path / "with, odd name", buckets=8).read()


def test_write_attempt_without_commit_marker_is_ignored(spark, tmp_path):
    table = counter(spark, tmp_path / "counter")
    log_table = AppendOnlyTable(spark, f"{tmp_path}/log", "id BIGINT")
    for attempt_dir in (
        "counter/0000000000.1.attempt/bucket=all.0-of-4",
        "log/0000000000.1.attempt",
    ):
        (tmp_path / attempt_dir).mkdir(parents=True)
        (tmp_path / attempt_dir / "part-0.parquet").write_text(
            "Made up for the test: a file that was cut short."
        )
    assert (
        not table.has(1) and table.read().collect() == log_table.read().collect() == []
    )
    merge_id_counts(spark, table, 1, 3)
    for _ in range(2):
        log_table.append(1, spark.range(3))
    assert table.read().count() == log_table.read().count() == 3
