"""Parse raw PLC frames, route them to positions and validate their values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow import rules
from paintflow.functions.json_text import (
    empty_nested_containers,
    parse_json_strict,
    evaluate_once,
    raw_member,
)
from paintflow.functions.times import (
    parse_local_timestamp,
    parse_utc_timestamp,
    to_wall_clock,
)
from paintflow.functions.vehicles import parse_fixed_width
from paintflow.operators.devices import DEVICE_ORDER
from paintflow.operators.joins import lookup_join
from paintflow.operators.sizes import is_small, repartition_for_parsing
from paintflow.sources.scratch import materialize

ACCEPTED = "accepted"

# The tag and value are variants because JSON numbers must be distinguished from numeric strings.
_MESSAGE_SCHEMA = "struct<type: string, tag: variant, value: variant, ts: string>"
# Variant types of a JSON integer: BIGINT, or a zero-scale DECIMAL if it overflows BIGINT.
_INTEGER_TYPES = ["BIGINT", *(f"DECIMAL({precision},0)" for precision in range(19, 39))]


def normalize_tag(tag: str) -> Column:
    """Strip the PLC name before the first dot, or prepend a dot if the tag has none."""
    return F.concat(F.lit("."), F.substr(tag, F.instr(tag, ".") + 1))


def prefilter_body_frames(
    frames: DataFrame, prefix: str = rules.BODY_PREFIX
) -> DataFrame:
    """Drop frames that cannot contain a real body's value, without parsing them.

    The filter has no false negatives: a JSON string that starts with the prefix either has it
    verbatim after the opening quote or contains an escape sequence.
    """
    message = F.col("message")
    return frames.filter(message.contains(f'"{prefix}') | message.contains("\\"))


def parse_frames(frames: DataFrame) -> DataFrame:
    """Parse each frame's message into ``tag``, ``ts``, ``value_text`` and ``value_type``.

    ``value_type`` is the Spark type name of the JSON value, ``VOID`` for a JSON null, and null
    if the key is absent. ``problem`` is null for a data change with a tag, and otherwise holds
    the rejection reason.
    """
    is_string = _string_or_null("json.value").isNotNull()
    value_type = F.when(is_string, "STRING").otherwise(
        F.schema_of_variant("json.value")
    )
    rejection_reason = (
        F.when(F.col("json").isNull(), "not_json_object")
        .when(~F.col("json.type").eqNullSafe("dataChange"), "other_type")
        .when(F.coalesce("tag", F.lit("")) == "", "no_tag")
    )
    return (
        repartition_for_parsing(frames, "seq")
        .withColumn("json", evaluate_once(_parse_message()))
        .withColumn("tag", _string_or_null("json.tag"))
        .select(
            *frames.columns,
            "tag",
            "json.ts",
            F.col("json.value").cast("string").alias("value_text"),
            value_type.alias("value_type"),
            rejection_reason.alias("problem"),
        )
    )


def filter_data_changes(frames: DataFrame) -> DataFrame:
    """Parse the frames and keep only data changes that have a tag."""
    return parse_frames(frames).filter(F.col("problem").isNull()).drop("problem")


def extract_raw_events(frames: DataFrame) -> DataFrame:
    """Extract every data change as sent, for the archive, excluding those with a JSON null value.

    ``event_time`` is the controller's local time, or the receipt time if that cannot be parsed.
    """
    value_type = F.col("value_type")
    value_text = (
        F.when(value_type.isNull(), "")
        .when(value_type.isin("STRING", "BIGINT"), F.col("value_text"))
        .otherwise(raw_member(F.col("message"), "value"))
    )
    event_time = F.coalesce(
        parse_local_timestamp(F.col("ts")), to_wall_clock("received_at")
    )
    return (
        filter_data_changes(frames)
        .filter(~value_type.eqNullSafe("VOID"))
        .select(
            "seq", "tag", value_text.alias("value_text"), event_time.alias("event_time")
        )
    )


def build_tag_routes(
    devices: DataFrame, positions: DataFrame, reused: bool = False
) -> DataFrame:
    """Build the lookup table from each known normalized tag to ``is_carrier`` and ``position_id``.

    A carrier tag maps to the last device that lists it, and takes precedence over an identical
    body tag. Its ``position_id`` is null if no position has that device's body tag. If ``reused``
    is true, the result is materialized regardless of its size.
    """
    body_tags = positions.select("tag", F.col("id").alias("position_id"))
    carrier_tags = (
        devices.filter(F.col("tag_carrier_id") != "")
        .groupBy(normalize_tag("tag_carrier_id").alias("route"))
        .agg(F.max_by(normalize_tag("tag"), F.struct(*DEVICE_ORDER)).alias("tag"))
    )
    carriers = carrier_tags.join(body_tags, "tag", "left")
    candidates = carriers.select(
        "route", F.lit(True).alias("is_carrier"), "position_id"
    ).union(body_tags.select("tag", F.lit(False), "position_id"))
    target = F.struct("is_carrier", "position_id")
    best = F.min_by(target, F.struct(~F.col("is_carrier"), "position_id")).alias("best")
    routes = candidates.groupBy("route").agg(best).select("route", "best.*")
    # Routes are far smaller than their sources. Once materialized, they can often be broadcast,
    # which avoids shuffling the feed.
    return materialize(routes) if reused or not is_small(routes) else routes


def classify_frames(frames: DataFrame, routes: DataFrame) -> DataFrame:
    """Parse and route every frame, and set ``outcome`` to accepted or the first rejection reason.

    A valid carrier value is a non-empty string or a non-zero integer, so the string ``"0"`` passes
    and the number 0 does not. A valid body value is a string of exactly 30 characters.
    """

    def parse_with_route(df: DataFrame) -> DataFrame:
        return parse_frames(df).withColumn("route", normalize_tag("tag"))

    def sample_frames(fraction: float) -> DataFrame:
        return parse_with_route(frames.sample(fraction))

    routed = lookup_join(
        parse_with_route(frames), routes, "route", "seq", sample=sample_frames
    )
    routed = routed.fillna(False, "is_carrier")
    value_text = F.col("value_text")
    is_string = F.col("value_type") == "STRING"
    is_integer = F.col("value_type").isin(_INTEGER_TYPES)
    is_valid_carrier = (is_string & (value_text != "")) | (
        is_integer & (value_text != "0")
    )
    is_valid_body = is_string & (F.length(value_text) == rules.BODY_VALUE_LENGTH)
    routing_outcome = (
        F.when(
            F.col("is_carrier") & ~is_valid_carrier.eqNullSafe(True),
            "bad_carrier_value",
        )
        .when(~F.col("is_carrier") & ~is_valid_body.eqNullSafe(True), "bad_body_value")
        .when(F.col("position_id").isNull(), "unknown_position")
        .otherwise(ACCEPTED)
    )
    return routed.withColumn("outcome", F.coalesce("problem", routing_outcome))


def decode_frames(frames: DataFrame, routes: DataFrame) -> DataFrame:
    """Decode the accepted frames into typed events.

    ``event_at`` is the receipt time, except that carrier events use their own timestamp if it is
    a well-formed UTC timestamp.
    """
    is_carrier = F.col("is_carrier")
    vehicle_id = parse_fixed_width("value_text", rules.BODY_VALUE_FIELDS)["vehicle_id"]
    carrier_timestamp = F.when(is_carrier, parse_utc_timestamp(F.col("ts")))
    return (
        classify_frames(frames, routes)
        .filter(F.col("problem").isNull() & (F.col("outcome") == ACCEPTED))
        .select(
            "seq",
            "position_id",
            F.when(is_carrier, "carrier").otherwise("body").alias("event_kind"),
            "value_text",
            F.when(~is_carrier, vehicle_id).alias("vehicle_id"),
            "received_at",
            F.coalesce(carrier_timestamp, "received_at").alias("event_at"),
        )
    )


def body_events(events: DataFrame) -> DataFrame:
    """Filter to the events that report the body at a position."""
    return events.filter(F.col("event_kind") == "body")


def count_daily_outcomes(classified: DataFrame) -> DataFrame:
    """Count frames per plant day and outcome, and record the first ``seq`` of each group."""
    plant_day = to_wall_clock("received_at").cast("date").alias("plant_day")
    return classified.groupBy(plant_day, "outcome").agg(
        F.count("*").alias("frame_count"), F.min("seq").alias("first_seq")
    )


def silent_positions(
    positions: DataFrame, devices: DataFrame, routes: DataFrame, classified: DataFrame
) -> DataFrame:
    """Return positions with no accepted body frame, each with the first applicable reason."""
    frame_stats = (
        classified.filter(F.col("problem").isNull() & ~F.col("is_carrier"))
        .groupBy(F.col("position_id").alias("id"))
        .agg(
            F.count("*").alias("frames"),
            F.bool_or(F.col("outcome") == ACCEPTED).alias("is_fed"),
        )
    )
    device_tags = devices.select(
        normalize_tag("tag").alias("tag"), F.lit(True).alias("is_listed")
    )
    reason = (
        F.when(~F.col("tag").startswith("."), "tag_without_leading_dot")
        .when(F.col("is_carrier"), "tag_taken_as_carrier_tag")
        .when(F.col("frames") > 0, "only_bad_values")
        .when(F.col("is_listed"), "no_frames")
        .otherwise("not_configured")
    )
    return (
        positions.join(frame_stats, "id", "left")
        .fillna({"frames": 0, "is_fed": False})
        .filter(~F.col("is_fed"))
        .join(routes.withColumnRenamed("route", "tag"), "tag", "left")
        .join(device_tags.distinct(), "tag", "left")
        .select(
            F.col("id").alias("position_id"),
            "plc",
            "tag",
            "process_area",
            reason.alias("reason"),
            F.col("frames").alias("rejected_frames"),
        )
    )


def find_noisy_tags(frames: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the normalized tags that account for at least ``min_share`` of all data changes."""
    per_tag = filter_data_changes(frames).groupBy(normalize_tag("tag").alias("tag"))
    counts = materialize(per_tag.agg(F.count("*").alias("frame_count")))
    with_total = counts.withColumn(
        "total_frames", counts.agg(F.sum("frame_count")).scalar()
    )
    return with_total.filter(F.col("frame_count") >= min_share * F.col("total_frames"))


def _parse_message() -> Column:
    """Parse the message JSON.

    Variants reject objects with duplicate keys, so valid JSON that fails to parse is retried with
    its nested containers emptied.
    """
    message = F.col("message")
    is_valid = parse_json_strict(message, "struct<type: string>").isNotNull()
    fallback = F.when(
        is_valid, parse_json_strict(empty_nested_containers(message), _MESSAGE_SCHEMA)
    )
    return F.coalesce(parse_json_strict(message, _MESSAGE_SCHEMA), fallback)


def _string_or_null(variant: str) -> Column:
    """Return the variant's value if it is a string, else null.

    Only strings can be cast to binary, so the cast serves as a cheap type check.
    """
    return F.try_variant_get(variant, "$", "binary").cast("string")
