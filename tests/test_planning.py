"""End-to-end tests from CSV extracts to SKU lookups. All tampered values are synthetic."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from shelfcast import cli
from shelfcast.errors import DataValidationError, SavedRunError
from shelfcast.operators import model, reconcile, stock
from shelfcast.operators.serving import RECOMMENDATION_COLUMNS
from shelfcast.plans.dataset import Dataset
from shelfcast.plans.planning import run_planning
from shelfcast.plans.serving import ServedPlan
from shelfcast.sources.runs import open_run, publish
from tests import shop
from tests.comparison import assert_same_table

DAYS = 240


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("planning")
    shop.write_csv_extracts(folder / "in", **shop.make_valid_extracts(DAYS))
    return folder


@pytest.fixture(scope="module")
def run(spark, folder):
    options = replace(
        shop.FAST_RUN_OPTIONS, strict=True, currency="XTS", keep_models=True
    )
    return run_planning(
        spark, f"{folder}/in", f"{folder}/out", f"{folder}/reports", options=options
    )


def republish_run(run, root, manifest_overrides=(), **transforms):
    """Publish a copy of a run's Parquet tables under `root`, with optional table transforms and manifest overrides."""
    table_names = [
        name
        for name, entry in run.manifest["outputs"].items()
        if entry["format"] == "parquet"
    ]
    table_builders = {
        name: lambda name=name: transforms.get(name, lambda df: df)(run.table(name))
        for name in table_names
    }
    return publish(
        run.spark,
        str(root),
        table_builders,
        lambda: run.manifest | dict(manifest_overrides),
    )


def command(spark, command_line):
    return cli.execute(spark, cli.parse_arguments(command_line.split()))


def test_output_tables_are_consistent(run):
    summary_pdf = run.table("sku_inputs").toPandas().set_index("sku").sort_index()
    forecasts_pdf = run.table("forecasts").toPandas()
    future, backtest = (
        forecasts_pdf[forecasts_pdf.row_type == row_type].groupby("sku")
        for row_type in ("future", "backtest")
    )
    assert summary_pdf.forecast_56d_units.to_dict() == pytest.approx(
        future.forecast.sum().to_dict()
    )
    error_std = {sku: (group.actual - group.forecast).std() for sku, group in backtest}
    assert summary_pdf.forecast_error_std.dropna().to_dict() == pytest.approx(error_std)
    assert (
        future.get_group("S1").eval("upper - forecast") / 1.96
    ).tolist() == pytest.approx([error_std["S1"]] * 56)
    assert summary_pdf.flag.fillna("").tolist() == [
        "",
        "Reorder now",
        "Markdown / clear",
        "Healthy",
        "Reorder now",
    ]
    scenario_pdf = run.table("promotion_scenario").toPandas()
    assert scenario_pdf.model_forecast.sum() == pytest.approx(
        future.model_forecast.sum().sum()
    )
    assert (
        scenario_pdf.all_promotion_model_forecast.sum()
        > scenario_pdf.model_forecast.sum()
    )


def test_unmodified_run_passes_reconciliation(spark, run, folder, capsys):
    assert command(spark, f"verify --run {run.root} --source {folder}/in") == 0
    assert "decision_values" in capsys.readouterr().out


@pytest.mark.parametrize(
    "changes",
    [
        {"flag": "'Healthy'"},
        {"priority": "'Low'"},
        {"safety_stock": "9999D"},
        {"reorder_point": "0D"},
        {"clearance_review_units": "777D"},
        {
            "recommended_order_qty": "recommended_order_qty + 1",
            "order_value": "order_value + unit_cost",
        },
        {"service_level": "0.99D"},
    ],
    ids=" ".join,
)
def test_reconciliation_detects_tampered_decision_values(run, changes):
    decision_df = run.table("recommendations").where("sku = 'S0'")
    tampered_df = decision_df.withColumns(
        {name: F.expr(expr) for name, expr in changes.items()}
    )
    matching_summary_df = tampered_df.selectExpr("*", "true AS inventory_available")
    check_df = reconcile.check_decision_values(
        tampered_df, matching_summary_df, run.table("inventory_forecasts"), 0.95
    )
    assert check_df.first().mismatches == 1


def test_reconciliation_detects_tampered_lookup_inputs(spark, run, folder):
    input_cols = [
        "current_stock",
        "on_order",
        "lead_time_days",
        "unit_cost",
        "price",
        "demand_std",
        "snapshot_date",
    ]
    derived_cols = [
        *stock.DEMAND_WINDOWS,
        "avg_daily_demand",
        "recommended_order_qty",
        "order_value",
    ]
    changes = {name: f"{name} + 1" for name in input_cols + derived_cols} | {
        "flag": "'Healthy'",
        "inventory_available": "false",
    }

    def replicate_sku(df):
        """Replicate SKU S0 once per tampered column, named after that column, plus one unmodified control."""
        return df.where("sku = 'S0'").withColumn(
            "sku", explode(lit([*changes, "untouched"]))
        )

    decisions_df, skus_df, forecasts_df = (
        replicate_sku(run.table(n))
        for n in ("recommendations", "sku_inputs", "inventory_forecasts")
    )
    skus_df = skus_df.withColumns(
        {
            name: F.expr(f"IF(sku = '{name}', {expr}, {name})")
            for name, expr in changes.items()
        }
    )
    unscored_df = run.table("sku_inputs").where("sku = 'NEW'")
    data = Dataset.load(spark, f"{folder}/in")
    source_dfs = [replicate_sku(df) for df in (data.sales, data.master, data.snapshots)]
    assert reconcile.check_decision_inputs(
        decisions_df, skus_df.union(unscored_df), *source_dfs
    ).first()[1:] == (16, 7 + 1)
    spurious_order_df = skus_df.union(unscored_df.fillna({"recommended_order_qty": 5}))
    assert reconcile.check_decision_values(
        decisions_df, spurious_order_df, forecasts_df, 0.95
    ).first()[1:] == (17, 6 + 3)


def test_lookup_recomputes_risk_but_not_forecast(spark, run, capsys):
    assert (
        command(spark, f"score --run {run.root} --sku s3 NEW S3 --service-level 0.99")
        == 0
    )
    high_service_rows = [
        json.loads(line) for line in capsys.readouterr().out.splitlines()
    ]
    default_rows = (
        ServedPlan(run).score([" s3", "new"]).orderBy("sku", "forecast_date").collect()
    )
    assert len(default_rows) == 112
    assert [row["forecast"] for row in high_service_rows] == [
        row.forecast for row in default_rows
    ]
    assert high_service_rows[-1]["safety_stock"] > default_rows[-1].safety_stock
    assert (default_rows[0].risk_available, default_rows[0].flag) == (False, None)
    assert {
        (row["currency"], row["scored_skus"], *row["unavailable_risk_skus"])
        for row in high_service_rows
    } == {("XTS", 1, "NEW")}
    assert "not current stock" in high_service_rows[0]["risk_scope"]


def test_lookup_matches_published_recommendations(run):
    lookup_df = (
        ServedPlan(run)
        .score(["S0", "S1", "S2", "S3"])
        .select("sku", "action_rank", *RECOMMENDATION_COLUMNS)
    )
    assert_same_table(
        lookup_df.distinct(), run.table("recommendations").select(lookup_df.columns)
    )


def test_all_models_are_saved_with_run(spark, run):
    origins = [
        str(shop.day(DAYS - days_back)) for days_back in (168, 112, 70, 56, 20, 0)
    ]
    assert [(fit["origin"], fit["tree_count"]) for fit in run.manifest["models"]] == [
        (origin, 3) for origin in origins
    ]
    assert model.load_model(spark, run.path(f"models/{origins[2]}")).getNumTrees == 3


@pytest.fixture
def copy(spark, run, tmp_path):
    """Copy the run to a temporary directory, preserving file modification times."""
    return open_run(
        spark,
        str(
            shutil.copytree(
                run.root, tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc")
            )
        ),
    )


@pytest.mark.parametrize(
    "defect",
    ["invalid_forecast", "duplicate_forecast_key", "sku_without_forecast", None],
)
def test_modified_file_triggers_full_revalidation(copy, defect):
    part_file = next(Path(copy.path("forecasts")).glob("*/*.parquet"))
    table = pq.ParquetFile(part_file).read()
    negative_table = table.set_column(
        table.column_names.index("forecast"),
        "forecast",
        pc.subtract(-1, table["forecast"]),
    )
    output_table = {
        "invalid_forecast": negative_table,
        "sku_without_forecast": table[:0],
    }.get(defect, table)
    pq.write_table(
        output_table,
        (
            part_file.with_stem("added")
            if defect == "duplicate_forecast_key"
            else part_file
        ),
    )
    if defect:
        with pytest.raises(SavedRunError, match=defect):
            ServedPlan(copy)
    else:
        assert not ServedPlan(copy).is_unchanged


def test_rejects_unchanged_run_with_defects_recorded_at_publish_time(run):
    load_checks = run.manifest["load_checks"] | {"defects": {"duplicate_sku": 1}}
    with pytest.raises(SavedRunError, match="duplicate_sku"):
        ServedPlan(replace(run, manifest=run.manifest | {"load_checks": load_checks}))


def test_single_sku_lookup_prunes_other_bucket_partitions(copy):
    plan = ServedPlan(copy)
    part_files = list(Path(copy.path("")).glob("*/sku_bucket=*/*.parquet"))
    other_bucket_files = [
        file
        for file in part_files
        if "S1" not in pq.ParquetFile(file).read()["sku"].to_pylist()
    ]
    for file in other_bucket_files:
        file.write_bytes(b"Made up for the test: opening this would fail.")
    assert len(part_files) - len(other_bucket_files) == 3 < len(other_bucket_files)
    assert len(plan.score(["s1"]).collect()) == 56


def test_rejects_invalid_lookups(spark, run, tmp_path):
    plan = ServedPlan(run)
    for skus in (None, [], [" "], [7], "S1", ["S1", "NOBODY"]):
        with pytest.raises(DataValidationError):
            plan.score(skus)
    assert command(spark, f"score --run {tmp_path} --sku S1") == 1
    assert command(spark, f"plan --source {tmp_path} --output {tmp_path}") == 2


def test_dashboard_exports_each_view_in_rank_order(spark, run, tmp_path):
    shop.write_tables(
        tmp_path,
        dashboard_views=[{"view_id": 1}, {"view_id": 2, "risk_flag": "Healthy"}],
    )
    views_path = tmp_path / "dashboard_views.parquet"
    assert (
        command(
            spark,
            f"dashboard --run {run.root} --views {views_path} --output {tmp_path}",
        )
        == 0
    )
    part_files = sorted(tmp_path.glob("runs/*/action_list/view_id=1/part-*.csv"))
    rows = [
        line.split(",")[:2]
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    assert rows == [
        ["sku", "action_rank"],
        ["S3", "1"],
        ["S0", "2"],
        ["S1", "3"],
        ["S2", "4"],
    ]
    assert (
        open_run(spark, str(tmp_path))
        .table("segment_insights")
        .where("measure = 'top_mover'")
        .count()
        == 5
    )


def test_partial_run_writes_empty_inventory_tables_with_full_schema(
    spark, run, tmp_path
):
    source_dir = shop.write_csv_extracts(
        tmp_path / "in", sales_daily=shop.sales("A", [2] * 20)
    )
    partial_run = run_planning(
        spark, source_dir, str(tmp_path / "out"), allow_partial=True
    )
    [row] = partial_run.table("sku_inputs").collect()
    assert (
        row.category,
        row.inventory_available,
        row.method,
        row.forecast_56d_units,
    ) == (
        "Category unavailable",
        False,
        "own-history mean fallback",
        112,
    )
    assert (
        len(partial_run.manifest["missing_extracts"]),
        partial_run.manifest["inventory_blocker"],
    ) == (3, "missing_extract")
    for name in (
        "recommendations",
        "inventory_forecasts",
        "inventory_unmatched",
        "risk_proxy_predictions",
    ):
        assert (partial_run.table(name).dtypes, partial_run.table(name).count()) == (
            run.table(name).dtypes,
            0,
        )
