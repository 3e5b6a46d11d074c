"""Staging tables in the cluster's shared directory.

A table that several steps read is written once under ``spark.checkpoint.dir``. Unlike a cache it survives executor
loss, and its readers get column pruning, filter pushdown and accurate size statistics for join planning.
"""

from __future__ import annotations

import gc
import re
import tempfile
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from shelfcast.functions.literals import identifier
from shelfcast.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_JOB_FOLDER_PROPERTY = "shelfcast.job.folder"
_DIAGNOSTIC_COMMANDS = "com.sun.management:type=DiagnosticCommand"

# Parquet writer options for sorted tables that serve point lookups, since a lookup reads whole pages.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}

_app_directories: dict[tuple[str, str], files.OwnedDirectory] = {}
_app_directories_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be left unconfigured only in local mode."""
    directory = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if directory:
        return directory
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share")


def _get_app_directory(spark: SparkSession) -> str:
    parent = shared_folder(spark)
    key = (spark.sparkContext.applicationId, parent)
    with _app_directories_lock:
        if key not in _app_directories:
            _app_directories[key] = files.OwnedDirectory(spark, parent, "shelfcast")
            _app_directories[key].remove_on_exit()
        return _app_directories[key].path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up when the enclosing ``working_tables`` block, or else the application, exits."""
    directory = spark.sparkContext.getLocalProperty(
        _JOB_FOLDER_PROPERTY
    ) or _get_app_directory(spark)
    return f"{directory}/{files.generate_unique_name(label)}"


def create_scratch_directory(spark: SparkSession, label: str) -> files.OwnedDirectory:
    """Create a scratch directory. The caller should remove it; otherwise it is removed on application exit."""
    return files.OwnedDirectory(spark, _get_app_directory(spark), label)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything staged within the block by this thread and its child threads."""
    sc = spark.sparkContext
    job_dir = files.OwnedDirectory(spark, _get_app_directory(spark), "job")
    previous_path = sc.getLocalProperty(_JOB_FOLDER_PROPERTY)
    sc.setLocalProperty(_JOB_FOLDER_PROPERTY, job_dir.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_JOB_FOLDER_PROPERTY, previous_path)
        job_dir.remove()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set a checkpoint directory if there is none. Spark ML needs one to truncate the lineage of large ensembles."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{_get_app_directory(spark)}/checkpoints")


def stage(frame: DataFrame, label: str, **writer_options: str) -> DataFrame:
    """Materialize a DataFrame to a Parquet staging table and return a DataFrame that reads from it."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, label)
    frame.write.options(**writer_options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def observe_metrics(
    frame: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects a ``rows`` count and the named aggregates when the DataFrame is written."""
    observation = Observation()
    aggregates = (
        expr(aggregate).alias(name)
        for name, aggregate in {"rows": "count(*)", **metrics}.items()
    )
    return frame.observe(observation, *aggregates), observation


def stage_with_metrics(
    frame: DataFrame, label: str, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage a DataFrame and return it with the metrics from ``observe_metrics``, without an extra Spark job."""
    frame, observation = observe_metrics(frame, metrics)
    return stage(frame, label), observation.get


def stage_bucketed(
    frame: DataFrame, label: str, buckets: int, key: str, *order: str
) -> DataFrame:
    """Stage a DataFrame already repartitioned by ``key`` as a bucketed table, read back as the same partitions, sorted.

    The key must not be null. The table is external and only briefly registered, so the catalog never owns its files.
    """
    spark = frame.sparkSession
    path = new_scratch_path(frame.sparkSession, label)
    table_name = f"{identifier(spark.catalog.currentDatabase())}.{files.generate_unique_name(label).replace('-', '_')}"
    writer = frame.write.bucketBy(buckets, key).sortBy(key, *order)
    writer.saveAsTable(
        table_name, "parquet", path=unquote(files.get_qualified_uri(spark, path))
    )
    # Spark skips bucketed scans in plans without a join or aggregate. Disable that for this table's session only.
    read_session = spark.newSession()
    for conf_key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(conf_key):
            read_session.conf.set(conf_key, value)
    read_session.conf.set(
        "spark.sql.sources.bucketing.autoBucketedScan.enabled", "false"
    )
    try:
        # Spark also ignores bucketing if the bucket column is pruned, which this filter prevents.
        return read_session.table(table_name).where(f"{key} IS NOT NULL")
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def trim_native_memory(spark: SparkSession) -> bool:
    """Release the driver JVM's freed native memory to the operating system. Return False if the JVM cannot.

    Compiling generated code for many plans leaves such memory behind, and it counts against the container's limit.
    """
    jvm = spark._jvm
    invoke_args = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    invoke_args[0], invoke_args[1] = (
        jvm.javax.management.ObjectName(_DIAGNOSTIC_COMMANDS),
        "systemTrimNativeHeap",
    )
    # Py4J cannot reflect on the MBean server's implementation class, so call it through its interface.
    interface = jvm.java.lang.Class.forName("javax.management.MBeanServer")
    invoke_method = next(
        method for method in interface.getMethods() if method.getName() == "invoke"
    )
    try:
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            invoke_args,
        )
    except Py4JJavaError:
        return False
    return True


def release_finished_jobs(spark: SparkSession) -> None:
    """Free the broadcasts and shuffle files of DataFrames that are no longer referenced.

    Spark cleans them up only after a driver garbage collection, which may not run for half an hour in a long pipeline.
    """
    gc.collect()
    getattr(spark._jvm, "java.lang.System").gc()
    trim_native_memory(spark)


def remove_scratch_directory(spark: SparkSession) -> None:
    """Remove the application's scratch directory early, between jobs. DataFrames that read from it become invalid."""
    with _app_directories_lock:
        app_dir = _app_directories.pop(
            (spark.sparkContext.applicationId, shared_folder(spark)), None
        )
    if app_dir:
        app_dir.remove()
