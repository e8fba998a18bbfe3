"""Body flow through the shop: stays, area visits, rework loops, transit times and stalled bodies.

``passes`` is the source pass log, with wall-clock timestamps. ``events`` are decoded body events.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow import rules
from paintflow.functions.times import (
    to_instant,
    instant_literal,
    micros_between,
    wall_seconds_between,
)
from paintflow.functions.vehicles import is_body
from paintflow.operators.dimensions import with_current_position
from paintflow.operators.joins import lookup_join
from paintflow.operators.ordered import (
    with_running_aggregates,
    collapse_runs,
    with_next_row,
)
from paintflow.operators.registry import body_passes, sortable_pass_struct
from paintflow.sources.scratch import materialize

PASS_ORDER = ("date_evt", "id")
THROUGHPUT_COUNTS = ("pass_count", "body_passes", "empty_passes")


def station_transitions(passes: DataFrame) -> DataFrame:
    """Return each body pass with the next station and the transit time in ``seconds``.

    Both are null for a body's last pass. Passes with a null or empty station are excluded.
    """
    valid_passes = body_passes(passes).filter(F.col("rw_station_id") != "")
    return with_next_row(
        valid_passes, ["vehicle_id"], PASS_ORDER, ["date_evt", "rw_station_id"]
    ).select(
        "vehicle_id",
        F.col("rw_station_id").alias("from_station"),
        F.col("next.rw_station_id").alias("to_station"),
        wall_seconds_between(F.col("date_evt"), F.col("next.date_evt"))
        .cast("double")
        .alias("seconds"),
    )


def hourly_throughput(passes: DataFrame) -> DataFrame:
    """Count total, body and empty-carrier passes per station and wall-clock hour."""
    day_start = F.col("date_evt").cast("date").cast("timestamp_ntz")
    hour_start = day_start + F.expr("INTERVAL '1' HOUR") * F.hour("date_evt")
    counts = (
        F.count("*"),
        F.count_if(is_body("body_id")),
        F.count_if(F.col("skid_is_empty") == 1),
    )
    return passes.groupBy("rw_station_id", hour_start.alias("hour_start")).agg(
        *(count.alias(name) for name, count in zip(THROUGHPUT_COUNTS, counts))
    )


def position_stays(events: DataFrame) -> DataFrame:
    """Return the intervals in which each position reported the same vehicle id, with event counts."""
    position_events = materialize(
        events.select("position_id", "seq", "vehicle_id", "received_at")
    )
    return collapse_runs(
        position_events, ["position_id"], ["seq"], "vehicle_id", ["received_at"]
    ).select(
        "position_id",
        F.col("seq").alias("first_seq"),
        "vehicle_id",
        F.col("received_at").alias("valid_from"),
        F.col("next.received_at").alias("valid_to"),
        F.col("row_count").alias("event_count"),
    )


def with_process_area(events: DataFrame, positions: DataFrame) -> DataFrame:
    """Join body events to their position's process area, materializing them to decode only once."""
    decoded = materialize(
        events.select("vehicle_id", "seq", "received_at", "position_id")
    )
    areas = positions.select(F.col("id").alias("position_id"), "process_area")
    return lookup_join(decoded, areas, "position_id", "seq")


def area_visits(events: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each body's visits to process areas. ``left_at`` is null for the current visit."""
    area_events = with_process_area(events.filter(is_body("vehicle_id")), positions)
    return collapse_runs(
        area_events, ["vehicle_id"], ["seq"], "process_area", ["received_at"]
    ).select(
        "vehicle_id",
        F.col("seq").alias("first_seq"),
        "process_area",
        F.col("received_at").alias("entered_at"),
        F.col("next.received_at").alias("left_at"),
        F.col("row_count").alias("event_count"),
    )


def area_dwell_times(visits: DataFrame) -> DataFrame:
    """Compute dwell time statistics of completed visits per area, clamping negative durations to 0."""
    completed_visits = materialize(
        visits.filter(F.col("left_at").isNotNull()).select(
            "process_area",
            # Encode the area as JSON to get a null-safe join key.
            F.to_json(F.struct("process_area")).alias("area"),
            "vehicle_id",
            F.greatest(micros_between("entered_at", "left_at"), F.lit(0)).alias(
                "micros"
            ),
        )
    )
    area_stats = completed_visits.groupBy("area", "process_area").agg(
        F.count("*").alias("visit_count"),
        F.countDistinct("vehicle_id").alias("vehicle_count"),
        F.avg("micros").alias("mean"),
        F.max("micros").alias("max"),
    )
    return area_stats.join(
        _exact_median(completed_visits, "area", "micros"), "area"
    ).select(
        "process_area",
        "visit_count",
        "vehicle_count",
        *(
            (F.col(name) / 1e6).alias(f"{name}_seconds")
            for name in ("mean", "median", "max")
        ),
    )


def rework_loops(passes: DataFrame) -> DataFrame:
    """Find bodies that revisited a station. Consecutive reads at a station count as one visit."""
    departures = station_transitions(passes).filter(
        ~F.col("to_station").eqNullSafe(F.col("from_station"))
    )
    visits = departures.groupBy("vehicle_id", "from_station").agg(
        F.count("*").alias("visits")
    )
    most_visited = F.min(F.struct(-F.col("visits"), "from_station"))["from_station"]
    return (
        visits.groupBy("vehicle_id")
        .agg(
            F.sum("visits").alias("visit_count"),
            F.count("*").alias("station_count"),
            (F.sum("visits") - F.count("*")).alias("return_count"),
            most_visited.alias("top_station"),
            F.max("visits").alias("top_station_visits"),
        )
        .filter(F.col("return_count") > 0)
    )


def transit_percentiles(passes: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate transit time percentiles between distinct stations, with rank error ``1 / accuracy``."""
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    percentiles = F.percentile_approx("seconds", list(quantiles.values()), accuracy)
    estimates = [percentiles[i].alias(name) for i, name in enumerate(quantiles)]
    return (
        station_transitions(passes)
        .filter(F.col("to_station") != F.col("from_station"))
        .groupBy("from_station", "to_station")
        .agg(F.count("*").alias("move_count"), *estimates)
    )


def estimate_distinct_bodies(passes: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate the number of distinct bodies per station by day, by month and overall.

    The log is read once into daily HyperLogLog sketches, which are merged for the longer periods.
    The default ``precision`` has a standard error of about 1.2%.
    """
    day = F.col("day")
    period_starts = {
        "day": day,
        "month": F.trunc(day, "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(kind).alias("period_kind"), start.alias("period_start"))
        for kind, start in period_starts.items()
    ]
    sketch = F.hll_sketch_agg("vehicle_id", precision)
    return (
        body_passes(passes)
        .filter(F.col("rw_station_id").isNotNull())
        .groupBy("rw_station_id", F.col("date_evt").cast("date").alias("day"))
        .agg(F.count("*").alias("passes"), sketch.alias("sketch"))
        .select("*", F.inline(F.array(*periods)))
        .groupBy("rw_station_id", "period_kind", "period_start")
        .agg(
            F.sum("passes").alias("pass_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_bodies"),
        )
    )


def held_bodies(
    passes: DataFrame,
    positions: DataFrame,
    now: datetime,
    stall_threshold: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Find bodies whose last checkpoint pass is older than ``stall_threshold``, with no exit since."""
    pass_struct = sortable_pass_struct("rw_station_id")
    is_checkpoint_or_exit = F.col("rw_station_id").isin(
        *rules.CHECKPOINT_STATIONS, rules.EXIT_STATION
    )
    stalled = (
        body_passes(passes)
        .groupBy("vehicle_id")
        .agg(
            F.max(F.when(is_checkpoint_or_exit, pass_struct)).alias("gate"),
            F.max(pass_struct).alias("last_pass"),
        )
        .filter(F.col("gate.rw_station_id") != rules.EXIT_STATION)
        .withColumn("passed_at", to_instant("gate.date_evt"))
        .withColumn("waited", micros_between("passed_at", instant_literal(now)))
        .filter(F.col("waited") > stall_threshold // timedelta(microseconds=1))
    )
    return with_current_position(stalled, positions).select(
        "vehicle_id",
        F.col("gate.rw_station_id").alias("retention_checkpoint_station"),
        F.col("passed_at").alias("retention_checkpoint_pass_at"),
        F.expr("waited DIV (3600 * 1000000L)").alias("hours_held"),
        F.col("last_pass.rw_station_id").alias("last_rw_station"),
        "current_process_area",
        "current_full_rb_code",
    )


def _exact_median(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute each key's median from cumulative counts, so no task holds all of a key's values."""
    group_sizes = df.groupBy(key_col).agg(F.count("*").alias("total"))
    value_counts = df.groupBy(key_col, value_col).agg(
        F.count("*").alias("equal"), F.count("*").alias("through")
    )
    cumulative_counts = with_running_aggregates(
        value_counts, [key_col], [value_col], {"through": F.sum}
    )
    is_middle = (F.col("total") / 2).between(
        F.col("through") - F.col("equal"), F.col("through")
    )
    middle_values = lookup_join(
        cumulative_counts, group_sizes, key_col, value_col, sample=df.sample
    ).filter(is_middle)
    return middle_values.groupBy(key_col).agg(F.avg(value_col).alias("median"))
