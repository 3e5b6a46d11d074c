"""Publish a set of tables atomically, so that readers always see one complete run.

    <root>/runs/run-<number>-<random>/<table>/   immutable data files
    <root>/manifests/<number>.json               written last; commits the run and makes it visible

Each attempt writes to its own directory, so partial output from a failed attempt is never visible to readers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import StructType

from shelfcast.concurrency import run_fail_fast
from shelfcast.errors import SavedRunError
from shelfcast.functions.literals import string
from shelfcast.sources import files
from shelfcast.sources.extracts import CSV_DIALECT
from shelfcast.sources.workspace import (
    SMALL_PAGE_OPTIONS,
    observe_metrics,
    trim_native_memory,
)

SCHEMA_VERSION = 2
SKU_BUCKET = "sku_bucket"

_CSV_OPTIONS = {
    **CSV_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class CsvExport:
    """A table to publish as CSV with a header, optionally partitioned by the ``split_by`` columns."""

    frame: DataFrame
    split_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class Table:
    """A table to publish as Parquet. The manifest records its row count and ``figures`` metrics, observed on write.

    With ``sku_buckets``, the table is partitioned by ``sku_bucket`` and sorted by SKU for point lookups.
    Set ``dealt`` if the DataFrame is already partitioned as by ``in_sku_buckets``, to avoid another shuffle.
    """

    frame: DataFrame
    figures: Mapping[str, str] = field(default_factory=dict)
    sku_buckets: int | None = None
    dealt: bool = False


# A DataFrame is published as a plain ``Table`` and a dict as a JSON document. Callables are evaluated lazily, a few
# at a time, so that adjacent outputs are computed concurrently.
OutputContent = DataFrame | Table | CsvExport | dict
Outputs = Mapping[str, OutputContent | Callable[[], OutputContent]]


def sku_bucket(buckets: int) -> str:
    return f"int(pmod(xxhash64(sku), {buckets})) AS {SKU_BUCKET}"


def in_sku_buckets(rows: DataFrame, buckets: int) -> DataFrame:
    """Repartition the rows into one partition per ``sku_bucket``."""
    return (
        rows.selectExpr("*", sku_bucket(buckets))
        .repartitionById(buckets, SKU_BUCKET)
        .drop(SKU_BUCKET)
    )


def records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect rows as dicts for a manifest or other document. The size of ``df`` must not grow with the input data."""
    return [row.asDict(recursive=True) for row in df.collect()]


def _manifest_path(root: str, run_no: int) -> str:
    return f"{root}/manifests/{run_no:08d}.json"


def _replace_non_finite(value: Any) -> Any:
    """Recursively replace NaN and infinity with None, since JSON cannot represent them."""
    if isinstance(value, dict):
        return {key: _replace_non_finite(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_replace_non_finite(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value


@dataclass(frozen=True)
class SavedRun:
    """An immutable snapshot of one committed run, unaffected by runs published later."""

    spark: SparkSession
    root: str
    manifest: dict[str, Any]

    def path(self, name: str) -> str:
        return f"{self.root}/runs/{self.manifest['folder']}/{name}"

    def table(self, name: str) -> DataFrame:
        entry = self.manifest["outputs"].get(name)
        if entry is None or not files.exists(self.spark, self.path(name)):
            raise SavedRunError(
                f"Run {self.manifest['run_no']} in {self.root} has no table {name}"
            )
        if entry["format"] == "csv":
            schema = StructType.fromJson(entry["schema"])
            df = self.spark.read.options(**_CSV_OPTIONS).csv(
                self.path(name), schema=schema
            )
            return df.select(*schema.names)
        return self.spark.read.parquet(self.path(name)).drop(SKU_BUCKET)

    def listing(self, names: Iterable[str]) -> DataFrame:
        """List the tables' files with their run-relative path, size and modification time, without opening them."""
        paths = [
            self.path(name)
            for name in names
            if files.exists(self.spark, self.path(name))
        ]
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(paths)
        )
        relative_path_sql = (
            f"substring_index(path, {string(self.manifest['folder'])}, -1) AS path"
        )
        return files_df.selectExpr(relative_path_sql, "length", "modificationTime")

    def document(self, name: str) -> dict[str, Any]:
        return files.read_json(self.spark, self.path(f"{name}.json"))

    def document_frame(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a JSON document as a single-row DataFrame with the given schema."""
        return self.spark.read.json(self.path(f"{name}.json"), schema, multiLine=True)

    def manifest_frame(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.json(
            _manifest_path(self.root, self.manifest["run_no"]), schema, multiLine=True
        )


def _get_latest_run_no(spark: SparkSession, root: str) -> int:
    name = files.find_last_matching_name(spark, f"{root}/manifests", "[0-9]*.json")
    return int(name.removesuffix(".json")) if name else 0


def open_run(spark: SparkSession, root: str, run_no: int | None = None) -> SavedRun:
    """Open the committed run ``run_no`` under ``root``, defaulting to the latest."""
    path = _manifest_path(root, run_no or _get_latest_run_no(spark, root))
    if not files.exists(spark, path):
        raise SavedRunError(f"No such run has been published in {root}")
    try:
        manifest = files.read_json(spark, path)
    except ValueError as error:
        raise SavedRunError(f"{path} is not valid JSON") from error
    if manifest.get("schema_version") != SCHEMA_VERSION:
        raise SavedRunError(
            f"{path} is not of schema version {SCHEMA_VERSION}; publish the run again"
        )
    return SavedRun(spark, root, manifest)


class RunDraft:
    """An uncommitted run that is not yet visible to readers.

    As a context manager, it deletes its directory if the block exits before the commit starts.
    """

    def __init__(self, spark: SparkSession, root: str, run_no: int | None = None):
        self._spark = spark
        self._root = root
        self._run_no = run_no or _get_latest_run_no(spark, root) + 1
        self._folder = files.OwnedDirectory(
            spark, f"{root}/runs", f"run-{self._run_no}"
        )
        self._outputs: dict[str, dict[str, Any]] = {}
        self._committing = False

    def __enter__(self) -> RunDraft:
        return self

    def __exit__(self, *_: object) -> None:
        if not self._committing:
            self._folder.remove()

    def path(self, name: str) -> str:
        return f"{self._folder.path}/{name}"

    def write(
        self, name: str, content: OutputContent | Callable[[], OutputContent]
    ) -> None:
        if callable(content):
            content = content()
        if isinstance(content, dict):
            files.create_json(
                self._spark, self.path(f"{name}.json"), _replace_non_finite(content)
            )
            self._outputs[name] = {"format": "json"}
        elif isinstance(content, CsvExport):
            content.frame.write.partitionBy(*content.split_by).options(
                **_CSV_OPTIONS
            ).csv(self.path(name))
            self._outputs[name] = {
                "format": "csv",
                "schema": content.frame.schema.jsonValue(),
            }
        else:
            self._write_table(
                name, content if isinstance(content, Table) else Table(content)
            )

    def _write_table(self, name: str, table: Table) -> None:
        if table.sku_buckets:
            bucketed_df = (
                table.frame
                if table.dealt
                else in_sku_buckets(table.frame, table.sku_buckets)
            )
            df, observation = observe_metrics(
                bucketed_df.selectExpr("*", sku_bucket(table.sku_buckets)),
                table.figures,
            )
            writer = (
                df.sortWithinPartitions(SKU_BUCKET, "sku")
                .write.partitionBy(SKU_BUCKET)
                .options(**SMALL_PAGE_OPTIONS)
            )
        else:
            df, observation = observe_metrics(table.frame, table.figures)
            writer = df.write
        writer.parquet(self.path(name))
        self._outputs[name] = entry = {"format": "parquet", **observation.get}
        if table.sku_buckets:
            entry["sku_buckets"] = table.sku_buckets
            if not entry["rows"]:
                # An empty partitioned write produces no data files, so write an empty one to preserve the schema.
                table.frame.where("false").write.parquet(self.path(name), mode="append")

    def so_far(self) -> SavedRun:
        """Return a view of the outputs written so far, so that the job can read them before committing."""
        manifest = {
            "run_no": self._run_no,
            "folder": self._folder.name,
            "outputs": dict(self._outputs),
        }
        return SavedRun(self._spark, self._root, manifest)

    def commit(self, details: Mapping[str, Any]) -> SavedRun:
        """Atomically publish all written outputs, including ``details`` in the manifest."""
        manifest = {
            "schema_version": SCHEMA_VERSION,
            "run_no": self._run_no,
            **details,
            "folder": self._folder.name,
            "outputs": dict(sorted(self._outputs.items())),
        }
        self._committing = True
        files.create_json(
            self._spark,
            _manifest_path(self._root, self._run_no),
            _replace_non_finite(manifest),
        )
        return open_run(self._spark, self._root, self._run_no)


def publish(
    spark: SparkSession,
    root: str,
    outputs: Outputs,
    details: Callable[[], Mapping[str, Any]] = dict,
    run_no: int | None = None,
    conclude: Callable[[RunDraft], Mapping[str, Any]] = lambda _: {},
) -> SavedRun:
    """Write the outputs in order, with bounded concurrency, and commit them as the next run under ``root``.

    The manifest includes the results of ``details``, which runs concurrently with the first writes, and ``conclude``,
    which is called with the draft after all writes finish.

    For idempotent retries, a scheduler should pass its own ``run_no``: an already committed run is returned unchanged.
    """
    if run_no and files.exists(spark, _manifest_path(root, run_no)):
        return open_run(spark, root, run_no)
    with RunDraft(spark, root, run_no) as draft:
        writers = (
            partial(draft.write, name, content) for name, content in outputs.items()
        )
        manifest_details, *_ = run_fail_fast(
            spark, details, *writers, upkeep=partial(trim_native_memory, spark)
        )
        return draft.commit({**manifest_details, **conclude(draft)})


def export_csv(run: SavedRun, root: str) -> SavedRun:
    """Publish a copy of a run under another root with every table as CSV. Nested columns are serialized as JSON."""

    def build_csv_export(name: str) -> CsvExport:
        df = run.table(name)
        nested_columns = [
            column
            for column, dtype in df.dtypes
            if dtype.startswith(("array", "map", "struct"))
        ]
        return CsvExport(
            df.withColumns({column: to_json(column) for column in nested_columns})
        )

    outputs = {
        name: partial(
            run.document if entry["format"] == "json" else build_csv_export, name
        )
        for name, entry in run.manifest["outputs"].items()
    }
    details = {name: value for name, value in run.manifest.items() if name != "run_no"}
    return publish(run.spark, root, outputs, lambda: details)
