"""Analyses relating a body's history before an inspection to the defects found.

``passes`` and ``inspections`` are the source tables, with wall-clock timestamps.
``inspection_totals`` is ``inspections`` with a ``total_defect_count`` column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow.analytics.flow import PASS_ORDER, with_process_area
from paintflow.functions.times import to_instant, wall_seconds_between
from paintflow.functions.vehicles import is_body, trimmed_id
from paintflow.operators.joins import lookup_join
from paintflow.operators.ordered import (
    as_of_join,
    first_per_key,
    top_n_per_key,
    with_next_row,
)
from paintflow.operators.registry import body_passes
from paintflow.sources.scratch import materialize


def first_inspections(inspection_totals: DataFrame) -> DataFrame:
    """Return each body's earliest inspection, before any repair could have changed its surface."""
    body_inspections = inspection_totals.filter(is_body("serial_number")).select(
        F.col("serial_number").alias("vehicle_id"),
        "history_id",
        "model",
        F.col("date_time").alias("inspected_at"),
        F.col("total_defect_count").alias("defects"),
    )
    return materialize(
        first_per_key(body_inspections, ["vehicle_id"], ["inspected_at", "history_id"])
    )


def passes_before_inspection(
    passes: DataFrame, inspected_bodies: DataFrame
) -> DataFrame:
    """Join passes to the output of ``first_inspections``, keeping those up to the inspection time."""
    joined = lookup_join(
        body_passes(passes), inspected_bodies, "vehicle_id", "id", "inner"
    )
    return joined.filter(F.col("date_evt") <= F.col("inspected_at"))


def position_at_inspection(
    inspections: DataFrame, passes: DataFrame, events: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return the vehicle's latest station and conveyor position as of each inspection."""
    inspection_times = inspections.select(
        "history_id",
        trimmed_id("serial_number").alias("vehicle_id"),
        "date_time",
        to_instant("date_time").alias("detect_time"),
    )
    inspected_ids = materialize(inspection_times.select("vehicle_id").distinct())

    def filter_inspected(df: DataFrame, row_id: str) -> DataFrame:
        """Keep rows of inspected vehicles, materialized because the as-of join's slicing rereads them."""
        return materialize(
            lookup_join(df, inspected_ids, "vehicle_id", row_id, "left_semi")
        )

    all_passes = passes.select(
        F.col("body_id").alias("vehicle_id"), *PASS_ORDER, "rw_station_id"
    )
    pass_log = filter_inspected(all_passes, "id")
    event_log = filter_inspected(with_process_area(events, positions), "seq")
    latest_passes = as_of_join(
        inspection_times,
        pass_log,
        "vehicle_id",
        ("date_time", "history_id"),
        PASS_ORDER,
    )
    event_order = ("received_at", "seq")
    latest_events = as_of_join(
        inspection_times,
        event_log,
        "vehicle_id",
        ("detect_time", "history_id"),
        event_order,
    )
    return (
        inspection_times.join(
            latest_passes.withColumnRenamed("match", "sighting"), "history_id"
        )
        .join(latest_events.withColumnRenamed("match", "event"), "history_id")
        .select(
            "history_id",
            "vehicle_id",
            "detect_time",
            "sighting.rw_station_id",
            to_instant("sighting.date_evt").alias("passed_at"),
            "event.position_id",
            "event.process_area",
            F.col("event.received_at").alias("positioned_at"),
        )
    )


def dwell_defect_correlation(
    inspection_totals: DataFrame, passes: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation of dwell time and first-inspection defect count per station.

    Dwell time runs from a pass to the body's next pass, and is included only if that next pass is
    no later than the inspection.
    """
    prior_passes = passes_before_inspection(
        passes, first_inspections(inspection_totals)
    )
    seconds = wall_seconds_between(F.col("date_evt"), F.col("next.date_evt"))
    dwell_times = (
        with_next_row(prior_passes, ["vehicle_id"], PASS_ORDER, ["date_evt"])
        .filter(F.col("rw_station_id").isNotNull() & F.col("next").isNotNull())
        .groupBy("vehicle_id", "rw_station_id", "defects")
        .agg(F.sum(seconds).cast("double").alias("dwell"))
    )
    has_variance = (F.min("dwell") < F.max("dwell")) & (
        F.min("defects") < F.max("defects")
    )
    pearson = F.covar_pop("dwell", "defects") / (
        F.stddev_pop("dwell") * F.stddev_pop("defects")
    )
    return dwell_times.groupBy("rw_station_id").agg(
        F.count("*").alias("body_count"),
        F.avg("dwell").alias("mean_dwell_seconds"),
        F.avg("defects").alias("mean_defects"),
        F.when(has_variance, pearson).alias("correlation"),
    )


def route_defect_comparison(
    inspection_totals: DataFrame, passes: DataFrame, route_length: int = 5
) -> DataFrame:
    """Aggregate first-inspection defects by the last ``route_length`` stations visited beforehand."""
    inspected_bodies = first_inspections(inspection_totals)
    station = F.col("rw_station_id")
    valid_passes = passes_before_inspection(passes, inspected_bodies).filter(
        station != ""
    )
    with_next = with_next_row(
        valid_passes, ["vehicle_id"], PASS_ORDER, ["rw_station_id"]
    )
    visits = with_next.filter(~F.col("next.rw_station_id").eqNullSafe(station))
    oldest_first = F.sort_array(F.collect_list(F.struct("rank_no", station)), asc=False)
    routes = (
        top_n_per_key(
            visits, ["vehicle_id"], [F.desc(name) for name in PASS_ORDER], route_length
        )
        .groupBy("vehicle_id")
        .agg(F.array_join(oldest_first["rw_station_id"], ">").alias("route"))
    )
    registered_ids = body_passes(passes).select("vehicle_id").distinct()
    return (
        inspected_bodies.join(registered_ids, "vehicle_id")
        .join(routes, "vehicle_id", "left")
        .groupBy(F.coalesce("route", F.lit("")).alias("route"))
        .agg(
            F.count("*").alias("body_count"),
            F.sum("defects").alias("total_defects"),
            F.avg("defects").alias("mean_defects"),
        )
    )
