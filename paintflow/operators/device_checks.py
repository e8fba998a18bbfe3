"""Validate device configurations before they are released."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.operators.devices import (
    DEVICE_ORDER,
    STANDARD_FIELDS,
    filter_device_entries,
)
from paintflow.operators.frames import normalize_tag
from paintflow.operators.joins import lookup_join
from paintflow.sources.scratch import materialize

# Optional device field: the carrier initially assigned to the device's position.
_OPTIONAL_FIELD = "carrier_id"
_TAG_CONFLICT_COLUMNS = {"tag": "tag_clash", "tag_carrier_id": "carrier_tag_clash"}


def validate_devices(entries: DataFrame) -> DataFrame:
    """Check each device for missing, unknown or out-of-order fields and for duplicate tags.

    Tracking routes frames by normalized tag, so body and carrier tags share one namespace. They
    must be unique across all active files, or within a single draft.
    """
    expected_fields = F.lit(list(STANDARD_FIELDS.values()))
    actual_fields = F.json_object_keys("device_json")
    missing_fields = (
        F.when(F.col(column).isNull(), name) for column, name in STANDARD_FIELDS.items()
    )
    extra_fields = F.array_except(
        actual_fields, F.array_append(expected_fields, _OPTIONAL_FIELD)
    )
    in_order = F.array_intersect(actual_fields, expected_fields) == F.array_intersect(
        expected_fields, actual_fields
    )
    devices = filter_device_entries(entries).select(
        "file_id",
        "kind",
        "plc_no",
        "device_no",
        *(
            F.coalesce(tag_col, F.lit("")).alias(tag_col)
            for tag_col in _TAG_CONFLICT_COLUMNS
        ),
        F.concat_ws(",", *missing_fields).alias("missing_fields"),
        F.sort_array(extra_fields).alias("extra_fields"),
        in_order.alias("in_order"),
    )
    routing_keys = devices.select(
        F.explode(F.array(*map(_routing_key, _TAG_CONFLICT_COLUMNS))).alias("route")
    ).dropna()
    duplicate_keys = materialize(
        routing_keys.groupBy("route").count().filter(F.col("count") > 1)
    )
    flagged = devices
    for tag_col, conflict_col in _TAG_CONFLICT_COLUMNS.items():
        sample_fn = devices.select(_routing_key(tag_col).alias("route")).sample
        join_inputs = flagged.withColumn("route", _routing_key(tag_col)), duplicate_keys
        joined = lookup_join(
            *join_inputs, "route", F.struct(*DEVICE_ORDER), sample=sample_fn
        )
        flagged = joined.select(
            *flagged.columns, F.col("count").isNotNull().alias(conflict_col)
        )
    has_expected_fields = (F.col("missing_fields") == "") & (
        F.size("extra_fields") == 0
    )
    has_valid_tags = (F.col("tag") != "") & ~F.greatest(*_TAG_CONFLICT_COLUMNS.values())
    validated = flagged.withColumn(
        "is_valid", has_expected_fields & F.col("in_order") & has_valid_tags
    )
    return validated.withColumn("extra_fields", F.array_join("extra_fields", ","))


def summarize_file_validation(validation_results: DataFrame) -> DataFrame:
    """Return the device count, invalid count and carrier tag coverage of each file with devices."""
    return validation_results.groupBy("file_id", "kind").agg(
        F.count("*").alias("device_count"),
        F.count_if(~F.col("is_valid")).alias("invalid_count"),
        F.avg((F.col("tag_carrier_id") != "").cast("int")).alias("carrier_tag_share"),
    )


def _routing_key(tag: str) -> Column:
    namespace = F.when(F.col("kind") == "active", "").otherwise(
        F.col("file_id").cast("string")
    )
    return F.when(F.col(tag) != "", F.concat(namespace, normalize_tag(tag)))
