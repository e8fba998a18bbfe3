"""Watermark and replay window logic for the defect job: which rows a refresh reads or misses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.functions.times import wall_clock_epoch
from paintflow.operators.defects import filter_valid_defects
from paintflow.operators.id_ranges import id_range
from paintflow.operators.joins import lookup_join
from paintflow.operators.merge import union_all
from paintflow.operators.ordered import with_running_aggregates, with_row_numbers
from paintflow.sources.scratch import materialize


def select_refresh_candidates(
    df: DataFrame, watermark: int | None, replay_window: int, max_id: int | None = None
) -> DataFrame:
    """Select the inspection or detail rows that are new or within the replay window.

    The window is an id offset below the watermark. Without a watermark, all rows count as new.
    """
    lower_bound = None if watermark is None else watermark - replay_window
    return id_range(df, "history_id", lower_bound, max_id)


def plan_catch_up_batches(
    inspections: DataFrame, batch_size: int = 2_000, replay_window: int = 500
) -> DataFrame:
    """Plan the batches of a catch-up from watermark 0, ending with a replay-only batch.

    All batches are derived at once from the id ranks. The range join between ids and watermarks
    is binned by the window width, so each id is compared only with nearby watermarks.
    """
    if batch_size < 1 or replay_window < 0:
        raise ValueError("batch_size must be positive and replay_window not negative")
    ids = inspections.select("history_id").filter(F.col("history_id") > 0)
    new_batches = materialize(
        with_row_numbers(ids, [], ["history_id"], "place")
        .groupBy(F.expr(f"(place - 1) DIV {batch_size} + 1").alias("batch_no"))
        .agg(
            F.count("*").alias("new_count"),
            F.min("history_id").alias("first_new"),
            F.max("history_id").alias("last_new"),
        )
    )
    watermarks = new_batches.selectExpr(
        "batch_no + 1 AS batch_no", "last_new AS watermark_before"
    )
    bin_size = max(replay_window, 1)
    watermark_bin = F.expr(f"watermark_before DIV {bin_size}")
    id_lag = F.col("watermark_before") - F.col("history_id")
    replayed_id = F.when((id_lag >= 0) & (id_lag < replay_window), F.col("history_id"))
    replay_stats = (
        watermarks.withColumn(
            "block", F.explode(F.array(watermark_bin - 1, watermark_bin))
        )
        .join(ids.withColumn("block", F.expr(f"history_id DIV {bin_size}")), "block")
        .groupBy("batch_no", "watermark_before")
        .agg(
            F.count(replayed_id).alias("replay_count"),
            F.min(replayed_id).alias("first_replayed"),
        )
    )
    last_id = F.coalesce("last_new", "watermark_before")
    batch_type = F.when(F.col("new_count") > 0, "new_and_replay").otherwise(
        "replay_only"
    )
    return (
        new_batches.join(replay_stats, "batch_no", "full")
        .fillna(0, ["new_count", "replay_count", "watermark_before"])
        .select(
            "batch_no",
            batch_type.alias("batch_type"),
            "new_count",
            "replay_count",
            (F.col("new_count") + F.col("replay_count")).alias("candidate_count"),
            F.coalesce("first_replayed", "first_new").alias("batch_min_history_id"),
            last_id.alias("batch_max_history_id"),
            "watermark_before",
            last_id.alias("watermark_after"),
        )
        .filter(F.col("candidate_count") > 0)
    )


def count_defects_missed_by_replay(
    inspections: DataFrame, details: DataFrame, replay_windows: Sequence[int]
) -> DataFrame:
    """Count the late-arriving defects that a continuous refresh would miss, per replay window.

    A defect is missed if, at write time, the watermark was at least a full window past its
    inspection id. Ids increase with arrival order, so the watermark is assumed to be one less than
    the lowest id not yet inspected. Defects without an inspection or a write time are excluded.
    """
    defects = filter_valid_defects(details).filter(F.col("written_at").isNotNull())
    defect_counts = defects.groupBy(
        "history_id", F.col("written_at").alias("time")
    ).count()
    inspection_ids = inspections.select("history_id")
    defect_counts = lookup_join(
        defect_counts, inspection_ids, "history_id", "time", "inner", defects.sample
    )
    watermark_bounds = inspections.selectExpr(
        "history_id", "date_time AS time", "history_id - 1 AS reached"
    )
    timeline = union_all([materialize(defect_counts), watermark_bounds])
    timeline = timeline.withColumn("countdown", wall_clock_epoch() - F.col("time"))
    # Scan in reverse chronological order. Inspections have a null count, so they sort first on ties.
    with_running_min = with_running_aggregates(
        timeline, [], ["countdown", "count", "history_id"], {"reached": F.min}
    )
    watermark = F.coalesce("reached", inspection_ids.agg(F.max("history_id")).scalar())

    def build_window_stats(window: int) -> Column:
        missed_count = F.coalesce(F.sum(f"beyond_{window}"), F.lit(0))
        return F.struct(
            F.lit(window).cast("bigint").alias("replay_window"),
            missed_count.alias("missed_defects"),
            F.count(f"beyond_{window}").alias("affected_inspections"),
            F.try_divide(missed_count, F.sum("defects")).alias("missed_share"),
        )

    lag = F.col("lag")
    missed_aggs = [
        F.sum(F.when(lag >= w, F.col("count"))).alias(f"beyond_{w}")
        for w in replay_windows
    ]
    return (
        with_running_min.filter(F.col("count").isNotNull())
        .withColumn("lag", watermark - F.col("history_id"))
        .groupBy("history_id")
        .agg(F.sum("count").alias("defects"), *missed_aggs)
        .agg(F.array(*map(build_window_stats, replay_windows)).alias("outcomes"))
        .select(F.inline("outcomes"))
    )
