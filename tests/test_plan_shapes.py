"""Tests for physical plan properties that cannot be verified from query results on small tables."""

import re

import pytest
from pyspark.ml.regression import GBTRegressor

from shelfcast.operators import (
    analytics,
    cleaning,
    history,
    joins,
    policy,
    serving,
    stock,
)
from shelfcast.plans.backtest import Backtest
from shelfcast.plans.dataset import Dataset
from shelfcast.plans.forecasters import ModelForecaster
from shelfcast.sources.extracts import read_table
from shelfcast.sources.specs import EXTRACTS, POLICY_SHEET, SALES

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        plan_text = capsys.readouterr().out
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_text
        )
        return plan_text

    return explain


@pytest.fixture(scope="module")
def data(spread_spark, odd_shop_dir):
    return Dataset.load(spread_spark, odd_shop_dir)


def test_deduplication_partially_aggregates_before_single_shuffle(data, plan):
    plan_text = plan(
        cleaning.deduplicate_by_key(data.extracts.raw(SALES), SALES, with_codes=True)
    )
    assert re.findall("Exchange|Aggregate", plan_text) == [
        "Aggregate",
        "Exchange",
        "Aggregate",
    ]
    assert "received_at" not in plan_text


def test_sales_cleaning_avoids_sort_with_or_without_text_columns(data, plan):
    raw_df = data.extracts.raw(SALES)
    extra_text_df = raw_df.selectExpr("*", "'Shop ' || currency AS outlet")
    assert "Sort" not in plan(
        cleaning.deduplicate_by_key(extra_text_df, SALES, with_codes=True)
    )
    assert "Sort" not in plan(cleaning.clean_rows_without_text(raw_df, SALES))
    assert not re.search("Sort|Exchange", plan(cleaning.clean_rows(raw_df, SALES)))


def test_all_fits_read_same_bucketed_table_without_shuffle_or_sort(
    data, plan, monkeypatch
):
    training_dfs = []
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda _, df: training_dfs.append(df.select("units_sold", "features")),
    )
    forecaster = ModelForecaster(data)
    forecaster.fit_all([*Backtest(forecaster).origins[1:], *data.next_origins])
    assert (
        len(training_dfs) == 3
        and len({tuple(df.inputFiles()) for df in training_dfs}) == 1
    )
    for df in training_dfs:
        assert "Bucketed: true" in (plan_text := plan(df)) and not re.search(
            "Sort|Exchange", plan_text
        )
        assert df.rdd.getNumPartitions() == len(df.inputFiles())
    assert data.spark.catalog.listTables() == []


@pytest.mark.parametrize("spec", EXTRACTS, ids=lambda spec: spec.name)
def test_parsing_codegen_stays_below_jit_method_size_limit(
    spark, odd_shop_dir, plan, spec
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    plan_text = plan(
        cleaning.filter_valid_rows(read_table(session, odd_shop_dir, spec), spec),
        "codegen",
    )
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_text)))
        < COMPILED_METHOD_BYTES
    )


def test_wide_table_shuffles_sales_by_sku_once(data, plan):
    plan_text = plan(
        joins.analysis_ready(data.sales, data.master, data.calendar, data.snapshots)
    )
    assert len(re.findall(r"Exchange hashpartitioning\(sku", plan_text)) == len(
        ["sales with snapshots", "master"]
    )


def test_sku_histories_push_down_date_filter_and_salt_category_key(data, plan):
    plan_text = plan(
        history.build_sku_histories(
            data.sales, data.series, data.master, data.next_origins
        ),
        "formatted",
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(sale_date", plan_text)
    assert re.search(r"hashpartitioning\(origin#\d+, category#\d+, _salt", plan_text)


def test_dashboard_views_avoid_single_partition_ranking(
    spread_spark, data, odd_shop_dir, plan
):
    policy_df = policy.filter_valid_policy_rows(
        read_table(spread_spark, odd_shop_dir, POLICY_SHEET)
    )
    skus_df = policy_df.selectExpr(
        "*", "sku AS category", "sku AS abc_class", "demand_60d AS forecast_56d_units"
    )
    views_df = serving.filter_valid_views(
        spread_spark.read.parquet(f"{odd_shop_dir}/dashboard_views.parquet")
    )
    decisions_df = serving.compute_view_decisions(views_df, skus_df)
    assert "SinglePartition" not in plan(serving.action_list(decisions_df))
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan(analytics.segment_insights(data.sales, decisions_df, data.end)),
    )


def test_demand_sigma_windows_share_one_shuffle_and_sort_of_sales(data, plan):
    origins_df = data.snapshots.selectExpr("sku", "snapshot_date AS origin")
    join_subplan = plan(stock.with_demand_sigma(origins_df, data.sales)).split(
        "SortMergeJoin"
    )[1]
    assert re.findall(r"Exchange|Sort\b|Window\b", join_subplan) == [
        "Sort",
        "Exchange",
        "Window",
        "Sort",
        "Exchange",
    ]


def test_segment_insights_avoids_sort_merge_join(data, plan):
    view_skus_df = data.series.selectExpr("explode(array(1L, 2L)) AS view_id", "sku")
    assert "SortMergeJoin" not in plan(
        analytics.segment_insights(data.sales, view_skus_df, data.end)
    )
