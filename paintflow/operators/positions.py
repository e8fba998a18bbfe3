"""Seed, update and query the conveyor positions table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paintflow import rules
from paintflow.functions.times import instant_literal
from paintflow.functions.vehicles import parse_fixed_width
from paintflow.operators.devices import DEVICE_ORDER
from paintflow.operators.merge import conform_schema
from paintflow.operators.ordered import first_per_key, with_row_numbers
from paintflow.sources.scratch import materialize

VEHICLE_COLUMNS = (*rules.BODY_VALUE_FIELDS, "raw_data")
# Per event kind, the column holding the sequence number of the last frame applied to a position.
SEQ_COLUMNS = {"body": "body_seq", "carrier": "carrier_seq"}
_POSITION_STATIC_COLUMNS = (
    "plc",
    "tag",
    "rb_index",
    "remark",
    "process_area",
    "carrier_id",
    "carrier_type",
)


def build_new_positions(
    positions: DataFrame, devices: DataFrame, now: datetime
) -> DataFrame:
    """Build an empty position from the first device of each tag not yet in ``positions``.

    Tags are stored as configured, so a tag missing its leading dot never matches a frame.
    New ids continue from the current maximum id, in device order.
    """
    candidates = first_per_key(
        devices.filter(F.col("tag") != ""), ["tag"], DEVICE_ORDER
    )
    new_devices = candidates.select(*_POSITION_STATIC_COLUMNS, *DEVICE_ORDER).join(
        positions, "tag", "left_anti"
    )
    max_id = positions.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    new_positions = with_row_numbers(
        materialize(new_devices), [], DEVICE_ORDER, "id"
    ).withColumns(
        {"id": max_id + F.col("id"), "position_created_at": instant_literal(now)}
    )
    return conform_schema(new_positions, positions.schema).select(*positions.columns)


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest ``body`` and ``carrier`` event per position ``id``, by arrival order."""
    event = F.struct("seq", "value_text", "event_at")
    return events.groupBy(F.col("position_id").alias("id")).agg(
        *(
            F.max(F.when(F.col("event_kind") == kind, event)).alias(kind)
            for kind in SEQ_COLUMNS
        )
    )


def apply_events(positions: DataFrame, latest_events: DataFrame) -> DataFrame:
    """Update positions with the output of ``get_latest_events``.

    The last event to arrive takes precedence, even if its event time is older. Applied sequence
    numbers are tracked in ``SEQ_COLUMNS``, so updates are idempotent and batches can be applied
    in any order.
    """
    seq_schema = StructType(
        [StructField(name, LongType()) for name in SEQ_COLUMNS.values()]
    )
    positions_with_seq = conform_schema(positions, seq_schema)

    def is_newer(event_col: str, applied_seq: Column) -> Column:
        return F.col(event_col).isNotNull() & (
            applied_seq.isNull() | (F.col(f"{event_col}.seq") > applied_seq)
        )

    def update_when(condition: Column, updates: dict[str, Column]) -> dict[str, Column]:
        return {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }

    body_updates = parse_fixed_width("body.value_text", rules.BODY_VALUE_FIELDS)
    body_updates |= {
        "raw_data": F.col("body.value_text"),
        "body_seq": F.col("body.seq"),
    }
    carrier_updates = {
        "carrier_id": F.col("carrier.value_text"),
        "carrier_seq": F.col("carrier.seq"),
    }
    timestamp_update = {"vehicle_updated_at": F.col("either.event_at")}
    return (
        positions_with_seq.join(
            latest_events.withColumn("either", F.greatest("body", "carrier")),
            "id",
            "left",
        )
        .withColumns(
            update_when(is_newer("body", F.col("body_seq")), body_updates)
            | update_when(is_newer("carrier", F.col("carrier_seq")), carrier_updates)
            | update_when(
                is_newer("either", F.greatest(*SEQ_COLUMNS.values())), timestamp_update
            )
        )
        .select(*positions_with_seq.columns)
    )


def find_stale_tags(positions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the tags of positions last updated before ``cutoff``, ignoring null update times."""
    stale = positions.filter(F.col("vehicle_updated_at") < instant_literal(cutoff))
    return stale.select("tag").distinct()


def clear_vehicles(positions: DataFrame, tags: DataFrame) -> DataFrame:
    """Set the vehicle columns to null for positions in ``tags``, preserving carrier columns."""
    tags_to_clear = tags.select("tag", F.lit(True).alias("listed")).distinct()
    updates = {
        name: F.when(F.col("listed").isNull(), F.col(name))
        for name in (*VEHICLE_COLUMNS, "vehicle_updated_at")
    }
    return (
        positions.join(tags_to_clear, "tag", "left")
        .withColumns(updates)
        .select(*positions.columns)
    )


def find_positions(positions: DataFrame, by: str, value: str) -> DataFrame:
    """Look up positions by exact match on ``tag``, ``rb_index``, ``plc`` or ``carrier``.

    ``rb_index`` is not unique across PLCs, so that lookup returns only the match with the lowest id.
    """
    lookup_columns = {
        "tag": "tag",
        "rb_index": "rb_index",
        "plc": "plc",
        "carrier": "carrier_id",
    }
    if by not in lookup_columns:
        raise ValueError(
            f"positions are looked up by one of {list(lookup_columns)}, not {by!r}"
        )
    matches = positions.filter(F.col(lookup_columns[by]) == value)
    return matches.orderBy("id").limit(1) if by == "rb_index" else matches


def get_occupied_positions(positions: DataFrame) -> DataFrame:
    """Return positions with a non-null vehicle id, numbered newest first in ``list_no``.

    Placeholder ids (dashes) count as occupied. Positions with a null update time sort first.
    """
    occupied = positions.filter(F.col("vehicle_id").isNotNull())
    with_age = occupied.withColumn("age", -F.unix_micros("vehicle_updated_at"))
    return with_row_numbers(with_age, [], ["age", "id"], "list_no").select(
        "list_no", *occupied.columns
    )


def get_empty_positions(positions: DataFrame) -> DataFrame:
    """Return positions with a null vehicle id, ordered by id."""
    return (
        positions.filter(F.col("vehicle_id").isNull())
        .select(
            "id", *_POSITION_STATIC_COLUMNS, "position_created_at", "vehicle_updated_at"
        )
        .orderBy("id")
    )


def summarize_occupancy(positions: DataFrame) -> DataFrame:
    """Count total, occupied and empty positions per PLC, plus a grand total row with a null PLC."""
    counts = (
        F.count("*").alias("total_positions"),
        F.count("vehicle_id").alias("occupied_positions"),
        F.count_if(F.col("vehicle_id").isNull()).alias("empty_positions"),
    )
    per_plc = positions.groupBy("plc").agg(*counts)
    return per_plc.unionByName(positions.agg(*counts), allowMissingColumns=True)
