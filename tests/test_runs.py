import sys
import threading
import time
from types import SimpleNamespace

import pytest

from shelfcast.concurrency import (
    MAX_CONCURRENT_ACTIONS,
    Once,
    shared_property,
    run_in_parallel,
)
from shelfcast.errors import SavedRunError
from shelfcast.sources import files, runs, workspace
from shelfcast.sources.runs import CsvExport, RunDraft, Table, open_run, publish
from tests.metrics import measured


def numbers(run, table_name):
    return sorted(row.id for row in run.table(table_name).collect())


def test_uncommitted_run_leaves_previous_run_readable(spark, tmp_path):
    root = str(tmp_path)
    first_run = publish(spark, root, {"a": spark.range(1), "b": spark.range(1)})
    RunDraft(spark, root).write("a", spark.range(5))
    assert numbers(open_run(spark, root), "a") == [0]

    second_run = publish(spark, root, {"a": spark.range(2), "b": spark.range(2)})
    assert (
        second_run.manifest["run_no"],
        numbers(second_run, "a"),
        numbers(first_run, "b"),
    ) == (2, [0, 1], [0])
    assert (
        publish(spark, root, {"a": spark.range(9)}, run_no=2)
        == second_run
        == open_run(spark, root)
    )


def test_failed_run_removes_only_its_own_directory(spark, tmp_path):
    first_run = publish(spark, str(tmp_path), {"a": spark.range(1)})
    with pytest.raises(ZeroDivisionError):
        publish(spark, str(tmp_path), {"a": spark.range(2), "b": lambda: 1 / 0})
    assert [run_dir.name for run_dir in (tmp_path / "runs").iterdir()] == [
        first_run.manifest["folder"]
    ]


def test_failed_output_cancels_running_outputs(spark, tmp_path):
    long_running_df = spark.range(10**15, numPartitions=1).selectExpr("max(hash(id))")
    with pytest.raises(ZeroDivisionError):
        publish(
            spark, str(tmp_path), {"slow": long_running_df, "broken": lambda: 1 / 0}
        )


def test_output_concurrency_is_bounded_when_all_wait_on_shared_result(spark, tmp_path):
    thread_ids = set()
    shared_result = Once(lambda: run_in_parallel(spark, *[lambda: time.sleep(0.1)] * 6))

    def build_output():
        thread_ids.add(threading.get_ident())
        return {"parts": len(shared_result())}

    run = publish(
        spark, str(tmp_path), {f"document{i}": build_output for i in range(20)}
    )
    assert (
        len(thread_ids) <= MAX_CONCURRENT_ACTIONS and len(run.manifest["outputs"]) == 20
    )


def test_pending_outputs_are_skipped_after_failure(spark, tmp_path):
    started_outputs = []
    pending_outputs = {
        f"later{i}": lambda: started_outputs.append(time.sleep(0.5)) or {}
        for i in range(20)
    }
    with pytest.raises(ZeroDivisionError):
        publish(spark, str(tmp_path), {"broken": lambda: 1 / 0, **pending_outputs})
    assert len(started_outputs) <= MAX_CONCURRENT_ACTIONS


def test_metrics_are_observed_during_write_without_extra_job(spark, tmp_path):
    def build_summary(draft):
        return {"mean": draft.so_far().manifest["outputs"]["a"]["total"] / 5}

    with measured(spark) as metrics:
        run = publish(
            spark,
            str(tmp_path),
            {"a": Table(spark.range(5), {"total": "sum(id)"})},
            conclude=build_summary,
        )
    assert (run.manifest["outputs"]["a"], run.manifest["mean"]) == (
        {"format": "parquet", "rows": 5, "total": 10},
        2,
    )
    assert metrics.jobs == 1


@pytest.mark.parametrize("rows", [0, 50])
def test_table_bucketed_by_sku_round_trips(spark, tmp_path, rows):
    skus_df = spark.range(rows).selectExpr("id", "string(id) AS sku")
    run = publish(spark, str(tmp_path), {"a": Table(skus_df, sku_buckets=4)})
    assert (run.table("a").columns, numbers(run, "a")) == (
        ["id", "sku"],
        list(range(rows)),
    )
    assert run.manifest["outputs"]["a"] == {
        "format": "parquet",
        "rows": rows,
        "sku_buckets": 4,
    }


def test_two_drafts_cannot_commit_same_run_number(spark, tmp_path):
    first_draft = RunDraft(spark, str(tmp_path))
    second_draft = RunDraft(spark, str(tmp_path))
    first_draft.commit({"by": "one"})
    with pytest.raises(FileExistsError):
        second_draft.commit({"by": "other"})
    assert open_run(spark, str(tmp_path)).manifest["by"] == "one"


def test_documents_and_csv_tables_round_trip(spark, tmp_path):
    rows = [(1, ' a "b",\nc\\ ', 0.1), (2, None, None), (2, "NA", 1e-9)]
    export = CsvExport(
        spark.createDataFrame(rows, "view BIGINT, text STRING, amount DOUBLE"),
        split_by=("view",),
    )
    run = publish(
        spark,
        str(tmp_path),
        {"table": export, "audit": {"scores": [float("nan"), 1.5]}},
    )
    assert sorted(map(tuple, run.table("table").collect()), key=str) == sorted(
        rows, key=str
    )
    assert run.document("audit") == {"scores": [None, 1.5]}
    with pytest.raises(SavedRunError, match="no table"):
        run.table("other")


def test_outdated_or_corrupt_manifest_is_rejected(spark, tmp_path):
    files.create_json(
        spark, f"{tmp_path}/manifests/00000001.json", {"schema_version": 1}
    )
    with pytest.raises(SavedRunError, match="schema version"):
        open_run(spark, str(tmp_path))
    # Simulate a truncated manifest.
    (tmp_path / "manifests" / "00000002.json").write_text('{"schema_ver')
    with pytest.raises(SavedRunError, match="not valid JSON"):
        open_run(spark, str(tmp_path))


def test_staged_tables_are_written_to_shared_directory(spark):
    shared_dir = workspace.shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in path
        for path in workspace.stage(spark.range(3), "test").inputFiles()
    )


def test_scratch_cleanup_preserves_rest_of_shared_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda session: str(tmp_path))
    (tmp_path / "other-job").mkdir()
    workspace.stage(spark.range(3), "test")
    assert len(list(tmp_path.iterdir())) == 2
    workspace.remove_scratch_directory(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["other-job"]


def test_job_deletes_only_its_own_staged_tables_across_threads(spark):
    def create_staged_file():
        return workspace.stage(spark.range(1), "test").inputFiles()[0]

    existing_path = create_staged_file()
    with workspace.working_tables(spark):
        job_paths = run_in_parallel(spark, create_staged_file, create_staged_file)
        assert all(files.exists(spark, path) for path in job_paths)
    assert [
        files.exists(spark, path)
        for path in (existing_path, *job_paths, create_staged_file())
    ] == [True, False, False, True]


@pytest.mark.skipif(
    sys.platform != "linux", reason="only JVMs on Linux can trim their native heap"
)
def test_native_memory_is_trimmed_only_if_jvm_supports_it(spark, monkeypatch):
    assert workspace.trim_native_memory(spark)
    monkeypatch.setattr(workspace, "_DIAGNOSTIC_COMMANDS", "absent:type=Nothing")
    assert not workspace.trim_native_memory(spark)


def test_native_memory_is_trimmed_while_output_is_running(spark, tmp_path, monkeypatch):
    trimmed = threading.Event()
    monkeypatch.setattr(runs, "trim_native_memory", lambda _: trimmed.set())
    run = publish(spark, str(tmp_path), {"slow": lambda: {"trimmed": trimmed.wait(30)}})
    assert run.document("slow") == {"trimmed": True}


def test_cluster_requires_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.shared_folder(cluster_session)


def test_shared_property_is_computed_once_across_threads(spark):
    class Job:
        calls = 0

        @shared_property
        def rows(self):
            self.calls += 1
            return spark.range(7).count()

    job = Job()
    assert run_in_parallel(spark, *[lambda: job.rows] * 4) == [7] * 4
    assert job.calls == 1
