"""Test helpers for tracking a job's reads, writes and Spark stages, and injecting task failures."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from paintflow.sources.store import Snapshot, Table, partition_of


def get_rewritten_partitions(
    table: Table, after: Snapshot, before: Snapshot
) -> set[int]:
    """Return the partitions that were written or emptied between the two snapshots."""
    return {*map(partition_of, {*after.folders(table)} ^ {*before.folders(table)})}


@contextmanager
def _capture_jobs(spark: SparkSession) -> Iterator[list[list[int]]]:
    """Yield a list that is populated on exit with the stage IDs of each Spark job."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    job_stage_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_stage_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    job_stage_ids.extend(
        [*tracker.getJobInfo(job_id).stageIds]
        for job_id in tracker.getJobIdsForGroup(job_group)
    )


@contextmanager
def stages_per_job(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the stage count of each Spark job.

    A shuffle adds a second stage.
    """
    stage_counts = []
    with _capture_jobs(spark) as jobs:
        yield stage_counts
    stage_counts.extend(map(len, jobs))


@contextmanager
def task_totals(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with the rows ``read`` from files and ``shuffled``."""
    totals = Counter()
    with _capture_jobs(spark) as jobs:
        yield totals
    status_store = spark.sparkContext._jsc.sc().statusStore()
    for stage in map(
        status_store.lastStageAttempt, {stage_id for job in jobs for stage_id in job}
    ):
        totals.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


@contextmanager
def folders_opened() -> Iterator[list[str]]:
    """Yield a list that records the table directories passed to ``Snapshot.scan``."""
    original_scan, scanned_dirs = Snapshot.scan, []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Snapshot,
            "scan",
            lambda *args: scanned_dirs.extend(args[2]) or original_scan(*args),
        )
        yield scanned_dirs


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this attempt is lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)
