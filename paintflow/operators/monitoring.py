"""Job health metrics from the run log, and freshness watermarks for the landed data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.functions.times import (
    micros_between,
    to_wall_clock,
    wall_seconds_between,
)
from paintflow.operators.ordered import with_running_aggregates, top_n, top_n_per_key

# Terminal run statuses. Other log rows are housekeeping entries or unfinished runs.
RUN_STATUSES = ("success", "noop", "skipped", "failed")
# Number of log rows shown in a job's status report.
STATUS_ROWS = 5


def get_job_status(log: DataFrame, job: str, limit: int = STATUS_ROWS) -> DataFrame:
    """Return a job's latest log rows, each with the job's current watermark."""
    entries = log.filter(F.col("job_name") == job)
    watermark = entries.dropna(subset="watermark_after").agg(
        F.max_by("watermark_after", "id")
    )
    report = entries.drop("job_name", "source_db_host", "source_db_name")
    return top_n(report, [F.desc("id")], limit).withColumn(
        "current_watermark", watermark.scalar()
    )


def get_summary_status(log: DataFrame, job: str, summary_stats: DataFrame) -> DataFrame:
    """Return ``get_job_status`` with the defect summary's statistics appended to every row."""
    stats_struct = summary_stats.fillna(0, "max_history_id").select(F.struct("*"))
    status = get_job_status(log, job).withColumn("extent", stats_struct.scalar())
    return status.select("*", "extent.*").drop("extent")


def compute_job_health(log: DataFrame, recent_runs: int = 100) -> DataFrame:
    """Compute per-job run and failure counts, streaks, last success, durations and skip rate."""
    finished_runs = log.filter(F.col("status").isin(*RUN_STATUSES))
    is_failed = F.col("status") == "failed"
    success_id = F.when(F.col("status") == "success", F.col("id"))
    duration_micros = micros_between("started_at", "finished_at")
    totals = finished_runs.groupBy("job_name").agg(
        F.count("*").alias("run_count"),
        F.count_if(is_failed).alias("failed_count"),
        F.max_by("finished_at", success_id).alias("last_success_at"),
        F.max_by("watermark_after", success_id).alias("last_success_watermark"),
        (F.avg(duration_micros) / 1e6).alias("mean_seconds"),
        (F.max(duration_micros) / 1e6).alias("max_seconds"),
    )
    # Gaps and islands: consecutive failures share the same running count of non-failed runs.
    outcomes = finished_runs.select(
        "job_name", "id", "status", (~is_failed).cast("bigint").alias("survived")
    )
    streaks = (
        with_running_aggregates(outcomes, ["job_name"], ["id"], {"survived": F.sum})
        .groupBy("job_name", "survived")
        .agg(F.count_if(is_failed).alias("streak"))
        .groupBy("job_name")
        .agg(
            F.max("streak").alias("longest_failure_streak"),
            F.max_by("streak", "survived").alias("current_failure_streak"),
        )
    )
    skip_rates = (
        top_n_per_key(finished_runs, ["job_name"], [F.desc("id")], recent_runs)
        .groupBy("job_name")
        .agg(
            F.avg((F.col("status") == "skipped").cast("int")).alias(
                "recent_skipped_share"
            )
        )
    )
    return (
        totals.join(streaks, "job_name")
        .join(skip_rates, "job_name")
        .select(
            "job_name",
            "run_count",
            "failed_count",
            "last_success_at",
            "last_success_watermark",
            "longest_failure_streak",
            "current_failure_streak",
            "mean_seconds",
            "max_seconds",
            "recent_skipped_share",
        )
    )


def compute_freshness_watermarks(positions: DataFrame, summary: DataFrame) -> DataFrame:
    """Compute the latest values from the tables and format them with ``build_freshness_rows``."""
    updated_at = positions.agg(F.max("vehicle_updated_at")).scalar()
    max_values = (
        summary.agg(F.max(name)).scalar() for name in ("date_time", "history_id")
    )
    return build_freshness_rows(summary.sparkSession, updated_at, *max_values)


def build_freshness_rows(
    spark: SparkSession, updated_at: Column, inspected_at: Column, history_id: Column
) -> DataFrame:
    """Build string watermarks for the latest position update, inspection time and inspection id."""
    max_values = (
        updated_at.alias("updated"),
        inspected_at.alias("inspected"),
        history_id.alias("id"),
    )
    watermarks = {
        "ods.rb_position_data.max_vehicle_updated_at": _format_plant_time(
            F.col("updated")
        ),
        "ods.history_station_defect_summary.max_date_time": _format_plant_time(
            F.col("inspected")
        ),
        "ods.history_station_defect_summary.max_history_id": F.col("id").cast("string"),
    }
    stack_args = (
        c
        for name, value in watermarks.items()
        for c in (F.lit(name), F.coalesce(value, F.lit("")))
    )
    unpivoted = F.stack(F.lit(len(watermarks)), *stack_args).alias(
        "source_name", "watermark_value"
    )
    return spark.sql("SELECT 1").select(*max_values).select(unpivoted)


def _format_plant_time(ts: Column) -> Column:
    """Format a timestamp in the plant's time zone, e.g. ``2026-05-06 11:59:58.25+08``."""
    offset_hours = (
        wall_seconds_between(to_wall_clock(ts, "UTC"), to_wall_clock(ts)) / 3600
    ).cast("int")
    return F.concat(
        to_wall_clock(ts).cast("string"), F.format_string("%+03d", offset_hours)
    )
