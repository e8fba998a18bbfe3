"""Hourly shop floor occupancy snapshots, reconstructed from the event feed.

Positions are not exploded to one row per hour. Each position state emits +1 when it begins and
-1 when it ends, and an area's counts are the running totals of those deltas.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paintflow.functions.times import instant_literal
from paintflow.operators.facts import classify_vehicles, join_carriers_to_orders
from paintflow.operators.merge import union_all
from paintflow.sources.scratch import materialize

_ENTITY_COUNTS = {
    f"{kind}_count": f"{kind}_vehicle" for kind in ("project", "product", "abnormal")
}
_HOUR_SECONDS = 3_600
_HOUR_MICROS = _HOUR_SECONDS * 10**6


def hourly_occupancy(
    events: DataFrame,
    positions: DataFrame,
    orders: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Count each process area's positions and carriers, by vehicle kind, hourly up to ``end``.

    A snapshot applies the decoded ``events`` received at or before it, and the highest ``seq``
    wins. A position with no event yet keeps its stored value. A null area forms its own group.
    """
    last_hour = int((end.timestamp() - start.timestamp()) // _HOUR_SECONDS)
    if last_hour < 0:
        raise ValueError("end must not be before start")
    start_micros = F.unix_micros(instant_literal(start))
    states = materialize(_states(events, positions, start_micros, last_hour))
    classified = classify_vehicles(join_carriers_to_orders(states, orders))
    deltas = classified.selectExpr(
        "process_area",
        "entity_type",
        "stack(2, hour, 1, next_hour, -1) AS (hour, step)",
    )
    hourly_deltas = deltas.groupBy("process_area", "hour").agg(
        *(
            F.sum(F.when(F.col("entity_type") == entity, F.col("step"))).alias(name)
            for name, entity in _ENTITY_COUNTS.items()
        )
    )
    areas = positions.groupBy("process_area").agg(F.count("*").alias("position_count"))
    snapshots = areas.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(last_hour)))
    )

    running_window = Window.partitionBy("process_area").orderBy("hour")
    totals = {
        name: F.coalesce(F.sum(name).over(running_window), F.lit(0))
        for name in _ENTITY_COUNTS
    }
    snapshot_counts = (
        union_all([snapshots, hourly_deltas])
        .withColumns(totals)
        .dropna(subset="position_count")
    )
    carrier_count = sum(map(F.col, _ENTITY_COUNTS))
    return snapshot_counts.select(
        F.timestamp_micros(start_micros + F.col("hour") * _HOUR_MICROS).alias(
            "snapshot_at"
        ),
        "process_area",
        "position_count",
        carrier_count.alias("carrier_count"),
        *_ENTITY_COUNTS,
        (carrier_count / F.col("position_count")).alias("occupancy"),
    )


def _states(
    events: DataFrame, positions: DataFrame, start_micros: Column, last_hour: int
) -> DataFrame:
    """Return each position's states, valid from snapshot ``hour`` until ``next_hour``.

    Events are pre-aggregated to one row per position and hour, so a noisy tag cannot cause skew.
    """

    def latest_value(event_kind: str, value_col: str) -> Column:
        sequenced_value = F.when(
            F.col("event_kind") == event_kind,
            F.struct("seq", F.col(value_col).alias("value")),
        )
        return F.max(sequenced_value).alias(event_kind)

    elapsed = F.greatest(F.unix_micros("received_at") - start_micros, F.lit(0))
    hour = F.call_function("div", elapsed + (_HOUR_MICROS - 1), F.lit(_HOUR_MICROS))
    bucketed_events = events.withColumns({"id": F.col("position_id"), "hour": hour})
    initial_rows = positions.select("id", F.lit(0).alias("hour"))
    hourly = (
        union_all([bucketed_events.filter(F.col("hour") <= last_hour), initial_rows])
        .groupBy("id", "hour")
        .agg(latest_value("body", "vehicle_id"), latest_value("carrier", "value_text"))
    )
    running_window = Window.partitionBy("id").orderBy("hour")
    return hourly.join(positions, "id").select(
        "id",
        "process_area",
        "hour",
        F.lead("hour", 1, last_hour + 1).over(running_window).alias("next_hour"),
        F.coalesce(F.max("body").over(running_window)["value"], "vehicle_id").alias(
            "vehicle_id"
        ),
        F.coalesce(F.max("carrier").over(running_window)["value"], "carrier_id").alias(
            "carrier_id"
        ),
    )
