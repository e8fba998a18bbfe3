"""Link inspections with a padded or unreadable serial number to their bodies.

A body passes its light tunnel's station shortly before it is inspected. The candidates for an
unreadable serial are therefore the bodies that passed in that window with no matching inspection
of their own. They are counted in one time-ordered sweep per station, since joining inspections to
passes would be quadratic in the traffic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow import rules
from paintflow.functions.times import wall_clock_epoch, wall_seconds_between
from paintflow.functions.vehicles import is_body, code_to_label
from paintflow.operators.joins import lookup_join
from paintflow.operators.merge import union_all
from paintflow.operators.ordered import with_running_aggregates, with_next_row
from paintflow.operators.registry import body_passes
from paintflow.sources.scratch import materialize

_ID_LENGTH = rules.BODY_VALUE_FIELDS["vehicle_id"][1]


def recover_inspections(
    inspections: DataFrame, passes: DataFrame, window_seconds: int = 600
) -> DataFrame:
    """Return an ``outcome`` for each inspection whose serial matches no body in the pass log.

    It is ``trimmed`` if the serial matches a body once spaces and tabs are stripped, otherwise
    ``unregistered`` if the stripped serial has the length of an id. The rest are unreadable:
    ``matched`` if they have one candidate whose passes no other unreadable inspection shares, else
    ``ambiguous`` or ``no_candidate``. ``vehicle_id`` is set for ``trimmed`` and ``matched`` rows.
    """
    window_micros = window_seconds * 10**6
    trimmed_serial = F.btrim("serial_number", F.lit(" \t")).alias("stripped")
    station = code_to_label("tunnel", rules.TUNNEL_STATIONS).alias("station")
    inspected_at = _to_epoch_micros("date_time")
    normalized = inspections.select(
        "history_id", "serial_number", trimmed_serial, station, inspected_at
    )
    bodies = materialize(body_passes(passes).select("vehicle_id").distinct())
    unmatched = lookup_join(
        normalized,
        bodies.toDF("serial_number"),
        "serial_number",
        "history_id",
        "left_anti",
    )
    body_lookup = bodies.withColumn("stripped", F.col("vehicle_id"))
    outcome = F.when(F.col("vehicle_id").isNotNull(), "trimmed")
    outcome = outcome.when(F.length("stripped") == _ID_LENGTH, "unregistered")
    sample_keys = normalized.select("stripped").sample
    joined = lookup_join(
        unmatched, body_lookup, "stripped", "history_id", sample=sample_keys
    )
    unlinked = materialize(joined.withColumn("outcome", outcome))

    is_unreadable = F.col("outcome").isNull()
    unreadable = (
        unlinked.filter(is_unreadable).select("history_id", "station", "at").dropna()
    )
    matches = _match_candidate_passes(
        unreadable,
        _find_unmatched_passes(passes, normalized, window_micros),
        window_micros,
    )
    candidate_count = F.when(is_unreadable, F.zeroifnull("candidates"))
    is_matched = (candidate_count == 1) & ~F.col("is_contested")
    match_outcome = (
        F.when(candidate_count == 0, "no_candidate")
        .when(is_matched, "matched")
        .otherwise("ambiguous")
    )
    return unlinked.join(matches, "history_id", "left").select(
        "history_id",
        "serial_number",
        F.coalesce("outcome", match_outcome).alias("outcome"),
        F.when(is_matched, F.col("candidate"))
        .otherwise(F.col("vehicle_id"))
        .alias("vehicle_id"),
        candidate_count.alias("candidate_count"),
    )


def _to_epoch_micros(time_col: str) -> Column:
    return (
        (wall_seconds_between(wall_clock_epoch(), F.col(time_col)) * 10**6)
        .cast("bigint")
        .alias("at")
    )


def _find_unmatched_passes(
    passes: DataFrame, inspections: DataFrame, window_micros: int
) -> DataFrame:
    """Return distinct tunnel passes not followed by an inspection of their body within the window.

    Time is split into buckets one window wide, so a pass only needs to be compared with its body's
    last inspection in the same bucket and the first in the next.
    """

    def bucket_key(offset: int = 0) -> Column:
        bucket_start = (
            F.col("at") - F.pmod("at", window_micros) + offset * window_micros
        )
        return F.concat_ws(":", bucket_start, "vehicle_id").alias("slot")

    serials = F.explode(F.array_distinct(F.array("serial_number", "stripped"))).alias(
        "vehicle_id"
    )
    body_inspections = inspections.select(serials, "at").filter(is_body("vehicle_id"))
    same_bucket = body_inspections.select(bucket_key(), F.col("at").alias("last"))
    next_bucket = body_inspections.select(bucket_key(-1), F.col("at").alias("next"))
    bounds = F.max("last").alias("last"), F.min("next").alias("next")
    buckets = union_all([same_bucket, next_bucket]).groupBy("slot").agg(*bounds)

    station = F.col("rw_station_id")
    tunnel_passes = body_passes(passes).filter(
        station.isin(*rules.TUNNEL_STATIONS.values())
    )
    reads = tunnel_passes.select(
        station.alias("station"), "vehicle_id", _to_epoch_micros("date_evt")
    )
    joined = lookup_join(reads.select("*", bucket_key()), buckets, "slot", None)
    has_inspection = (F.col("last") >= F.col("at")) | (
        F.col("next") <= F.col("at") + window_micros
    )
    return materialize(
        joined.filter(~has_inspection.eqNullSafe(True))
        .select(*reads.columns)
        .distinct()
    )


def _match_candidate_passes(
    unreadable: DataFrame, unmatched_passes: DataFrame, window_micros: int
) -> DataFrame:
    """Return each inspection's candidate count, latest candidate and ``is_contested`` flag."""
    # A body is a candidate from its pass until the window ends or its next pass supersedes it.
    intervals = with_next_row(
        unmatched_passes, ["station", "vehicle_id"], ["at"], ["at"]
    )
    interval_end = F.least(F.col("at") + window_micros + 1, F.col("next.at"))
    bounds = F.explode(F.create_map(F.lit(1), "at", F.lit(-1), interval_end)).alias(
        "step", "edge"
    )
    deltas = (
        intervals.select("*", bounds)
        .groupBy("station", F.col("edge").alias("at"))
        .agg(
            F.sum("step").alias("candidates"),
            F.max(F.struct("at", "vehicle_id")).alias("latest"),
        )
    )
    # Deltas have a null history_id, so they sort before inspections with the same timestamp.
    timeline = materialize(union_all([deltas, unreadable]))
    order_by = ["at", "history_id"]
    running_totals = with_running_aggregates(
        timeline, ["station"], order_by, {"candidates": F.sum, "latest": F.max}
    )
    matches = materialize(running_totals.dropna(subset="history_id"))

    # If any two inspections share a pass, consecutive ones share the earlier one's latest pass.
    consecutive_pairs = with_next_row(matches, ["station"], order_by, order_by)
    conflicts = consecutive_pairs.filter(
        F.col("latest.at") >= F.col("next.at") - window_micros
    )
    conflicting_ids = conflicts.select(
        F.explode(F.array("history_id", "next.history_id")).alias("history_id")
    )
    contested = conflicting_ids.distinct().withColumn("is_contested", F.lit(True))
    return matches.join(contested, "history_id", "left").select(
        "history_id",
        "candidates",
        F.col("latest.vehicle_id").alias("candidate"),
        F.col("is_contested").isNotNull().alias("is_contested"),
    )
