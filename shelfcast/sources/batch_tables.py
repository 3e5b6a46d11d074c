"""Plain Parquet tables with exactly-once writes for streaming micro-batches.

Each batch writes one directory, named by sequence number and batch ID, which is committed once Spark adds ``_SUCCESS``.
Data is never modified or deleted, so failed attempts are simply ignored. Concurrent writers are not supported.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shelfcast.functions.literals import empty_table
from shelfcast.sources import files
from shelfcast.sources.workspace import SMALL_PAGE_OPTIONS, stage

Transform = Callable[[DataFrame], DataFrame]

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class _BatchDirectoryTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def finished(self, batch_id: int | str = "*") -> list[str]:
        """Return the directories of committed batches, oldest first."""
        success_markers = files.glob_paths(
            self._spark, f"{self._path}/*.{batch_id}.*/_SUCCESS"
        )
        return [posixpath.dirname(marker) for marker in success_markers]

    def has(self, batch_id: int | str) -> bool:
        if not re.fullmatch(r"[A-Za-z0-9-]+", str(batch_id)):
            raise ValueError(
                f"A batch id may hold only letters, digits and hyphens, not {batch_id!r}"
            )
        return bool(self.finished(batch_id))

    def _write(self, batch_id: int | str, writer: DataFrameWriter) -> None:
        if not self.has(batch_id):
            dir_name = f"{len(self.finished()):010d}.{batch_id}.{files.generate_unique_name('attempt')}"
            writer.options(**_SUCCESS_MARKER_OPTIONS).parquet(
                f"{self._path}/{dir_name}"
            )

    def _scan(self, directories: Collection[str]) -> DataFrame:
        if not directories:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*directories)


class AppendOnlyTable(_BatchDirectoryTable):
    """A table that reads as the union of all committed batches."""

    def append(self, batch_id: int | str, df: DataFrame) -> None:
        self._write(batch_id, df.write)

    def read(self) -> DataFrame:
        return self._scan(self.finished())


class BucketSpec(NamedTuple):
    """Hash partitioning on ``key`` into ``count`` buckets, per period of ``days`` days if a ``date`` column is set."""

    key: str
    count: int
    date: str | None = None
    days: int = 14

    @property
    def suffix(self) -> str:
        return f"-of-{self.count}"

    @property
    def column(self) -> str:
        period = (
            f"date_sub({self.date}, pmod(unix_date({self.date}), {self.days}))"
            if self.date
            else "'all'"
        )
        return f"concat({period}, '.', pmod(xxhash64({self.key}), {self.count}), '{self.suffix}') AS bucket"


class BucketedTable(_BatchDirectoryTable):
    """A copy-on-write table with one row per key.

    Each batch rewrites only the affected buckets, and reads use the latest version of each bucket.
    Rows are sorted by ``order`` within a bucket, so filters on those columns skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        buckets: BucketSpec,
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._buckets, self._order = buckets, order

    def _written(self) -> list[str]:
        committed_batches = set(self.finished())
        bucket_dirs = files.glob_paths(self._spark, f"{self._path}/*/bucket=*")
        if not all(
            bucket_dir.endswith(self._buckets.suffix) for bucket_dir in bucket_dirs
        ):
            raise ValueError(
                f"{self._path} was not started with {self._buckets.count} buckets"
            )
        return [
            bucket_dir
            for bucket_dir in bucket_dirs
            if posixpath.dirname(bucket_dir) in committed_batches
        ]

    @staticmethod
    def _latest(bucket_dirs: Sequence[str]) -> dict[str, str]:
        return {bucket_dir.rpartition("=")[2]: bucket_dir for bucket_dir in bucket_dirs}

    def superseded(self) -> list[str]:
        """Return the bucket directories superseded by a later batch. A retention policy may delete them."""
        bucket_dirs = self._written()
        return sorted(set(bucket_dirs) - set(self._latest(bucket_dirs).values()))

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the full table, or prune it to the buckets that the rows of ``near`` map to."""
        latest_dirs = self._latest(self._written())
        if latest_dirs and near is not None:
            affected_buckets = (
                near.selectExpr(self._buckets.column).distinct().collect()
            )
            latest_dirs = {
                bucket: latest_dirs[bucket]
                for (bucket,) in affected_buckets
                if bucket in latest_dirs
            }
        return self._scan(latest_dirs.values())

    def replace(self, batch_id: int | str, df: DataFrame) -> None:
        """Overwrite the buckets that the rows of ``df`` map to, leaving other buckets unchanged."""
        bucketed_df = df.selectExpr("*", self._buckets.column).repartition("bucket")
        writer = bucketed_df.sortWithinPartitions(
            "bucket", *self._order
        ).write.partitionBy("bucket")
        self._write(
            batch_id, writer.options(**SMALL_PAGE_OPTIONS) if self._order else writer
        )

    def merge(
        self, batch_id: int | str, updates_df: DataFrame, reduce_by_key: Transform
    ) -> None:
        """Upsert a batch with unique keys. ``reduce_by_key`` reduces the existing and new rows to one per key."""
        if self.finished() and not self.has(batch_id):
            updates_df = stage(updates_df, "changes")
            updates_df = reduce_by_key(
                self.read(near=updates_df).unionByName(updates_df)
            )
        self.replace(batch_id, updates_df)
