"""Measure the rows read, shuffled and written by the Spark jobs in a code block, using Spark's status store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0
    jobs: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield metrics for the Spark jobs run in the ``with`` block. Values are populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = WorkloadMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    metrics.jobs = len(tracker.getJobIdsForGroup(job_group))
    for stage_id in {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.rows_read += stage.inputRecords()
            metrics.rows_shuffled += stage.shuffleWriteRecords()
            metrics.rows_written += stage.outputRecords()
