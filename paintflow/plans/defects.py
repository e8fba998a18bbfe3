"""Plans for the defect summary table and its refresh job."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paintflow.jobs import defects as defect_job
from paintflow.jobs.tables import SUMMARY
from paintflow.operators.defects import get_latest_inspections, compute_summary_stats
from paintflow.operators.monitoring import get_summary_status
from paintflow.operators.replay import (
    plan_catch_up_batches,
    count_defects_missed_by_replay,
)
from paintflow.operators.retention import RETENTION_MODES, Retention, retention_report
from paintflow.plans.plant import AS_OF, PlantTables
from paintflow.schemas import SUMMARY_COLUMNS


def refresh_defect_summary(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    retention: Retention = Retention(),
) -> DataFrame:
    """Run the defect job on an empty store and return the summary, one row per inspection."""
    plant = PlantTables(spark, data_dir)
    store = plant.trial_store()
    settings = defect_job.DefectSettings(retention=retention)
    defect_job.run_defect_job(store, plant.source, "refresh", now, settings)
    return store.read(SUMMARY).select(*SUMMARY_COLUMNS)


def apply_summary_retention(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the stored summary after pruning it to the latest 60,000 rows and three months."""
    return refresh_defect_summary(spark, data_dir, now, Retention("both"))


def retention_mode_report(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    row_limits: Sequence[int] = (500, 60_000),
) -> DataFrame:
    """Report what each retention mode and row limit would delete or retain in the summary."""
    policies = [
        Retention(mode, limit) for mode in RETENTION_MODES for limit in row_limits
    ]
    return retention_report(PlantTables(spark, data_dir).headers, policies, now)


def plan_refresh_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches of a full backfill, with their new ids, replayed ids and watermarks."""
    return plan_catch_up_batches(PlantTables(spark, data_dir).inspections)


def replay_window_report(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[int] = (10, 100, 500, 2_000, 10_000),
) -> DataFrame:
    """Count the late-arriving defects each replay window would miss, to help size the window."""
    plant = PlantTables(spark, data_dir)
    return count_defects_missed_by_replay(plant.inspections, plant.details, windows)


def summary_refresh_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the defect job's last five log rows, its watermark, and summary size and ranges."""
    plant = PlantTables(spark, data_dir)
    summary_stats = compute_summary_stats(plant.headers)
    return get_summary_status(
        plant.source("refresh_log"), defect_job.JOB, summary_stats
    )


def latest_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest inspection for each vehicle."""
    return get_latest_inspections(PlantTables(spark, data_dir).named_headers)
