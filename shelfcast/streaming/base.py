"""Shared components of the incremental jobs: file source, trigger settings and quarantine.

Late data is accepted indefinitely, so a watermark could never evict a key. The jobs therefore keep their
history in queryable, bucketed Parquet tables rather than in a state store that would grow without bound.
"""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.concurrency import run_in_parallel
from shelfcast.operators import cleaning
from shelfcast.operators.quarantine import QUARANTINE_SCHEMA, invalid_rows
from shelfcast.sources import files
from shelfcast.sources.batch_tables import AppendOnlyTable
from shelfcast.sources.specs import ARRIVAL_COLUMN, TableSpec
from shelfcast.sources.workspace import working_tables

DEFAULT_SKU_BUCKETS = 4


@dataclass(frozen=True)
class TriggerSettings:
    """Micro-batch trigger settings. Without ``every_seconds``, the stream processes all available data and stops."""

    every_seconds: int | None = None
    files_per_batch: int | None = None


def read_extract_stream(
    spark: SparkSession, path: str, spec: TableSpec, trigger: TriggerSettings
) -> DataFrame:
    """Stream Parquet files from a landing directory, or a single file, using the extract's schema."""
    reader = spark.readStream.schema(spec.text_schema)
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    # By default Spark ignores files over a week older than the newest one, which could drop late-arriving files.
    reader = reader.option("maxFileAge", "36500d")
    if files.is_directory(spark, path):
        return reader.parquet(path)
    # The file source accepts a directory or a glob pattern, but not a plain file path.
    directory, filename = posixpath.split(path)
    return reader.parquet(posixpath.join(directory, f"{{{filename}}}"))


class IncrementalJob(ABC):
    """Base class for jobs that incrementally update the tables in ``folder`` from batches of one extract.

    Results do not depend on batch order or boundaries. Writes are idempotent: each table recognizes a batch
    that is replayed after a restart by its ID.

    A batch rewrites every bucket it affects. Choose ``sku_buckets`` so that one task can write one bucket's share of
    four weeks of rows. The bucket count cannot be changed for an existing folder.
    """

    spec: TableSpec

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.quarantine = AppendOnlyTable(
            spark, f"{folder}/quarantine", QUARANTINE_SCHEMA
        )

    @abstractmethod
    def merge_valid(self, valid_df: DataFrame, batch_id: int | str) -> None:
        """Merge a batch's valid rows, which include their arrival timestamp, into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the latest batch."""

    def apply(self, batch_df: DataFrame, batch_id: int | str) -> None:
        """Process one raw batch from a stream or a scheduled load, merging valid rows and quarantining the rest."""
        valid_df = cleaning.filter_valid_rows(
            batch_df, self.spec, received_at=f"CAST({ARRIVAL_COLUMN} AS TIMESTAMP_NTZ)"
        )
        with working_tables(self.spark):
            run_in_parallel(
                batch_df.sparkSession,
                lambda: self.merge_valid(valid_df, batch_id),
                lambda: self.quarantine.append(
                    batch_id, invalid_rows(batch_df, self.spec)
                ),
            )

    def follow(
        self, landing_path: str, trigger: TriggerSettings = TriggerSettings()
    ) -> StreamingQuery:
        """Start a streaming query on a landing directory, resuming from the checkpoint in ``folder`` if there is one.

        The checkpoint is stored alongside the tables because they record its batch IDs.
        """
        trigger_args = (
            {"processingTime": f"{trigger.every_seconds} seconds"}
            if trigger.every_seconds
            else {"availableNow": True}
        )
        return (
            read_extract_stream(self.spark, landing_path, self.spec, trigger)
            .writeStream.foreachBatch(self.apply)
            .trigger(**trigger_args)
            .start(checkpointLocation=f"{self.folder}/checkpoint")
        )
