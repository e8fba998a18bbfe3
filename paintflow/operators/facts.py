"""Transformations that build the warehouse's five fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow import rules
from paintflow.functions.vehicles import code_to_label, order_pin, trimmed_id
from paintflow.operators.defects import COUNT_COLUMNS, filter_identified_inspections
from paintflow.operators.joins import fan_out, lookup_join
from paintflow.operators.ordered import first_per_key
from paintflow.operators.registry import deduplicate_orders_by_pin
from paintflow.operators.sizes import is_small

# Maps defect summary columns to their output names when joined with the body columns.
INSPECTION_COLUMNS = {
    "history_id": "history_id",
    "model": "defect_model",
    "type_name": "defect_type_name",
    "black_roof": "defect_black_roof",
    "color_code": "defect_color_code",
    "date_time": "detect_time",
    "tunnel": "tunnel",
    "cycle_no": "cycle_no",
    **{name: name for name in COUNT_COLUMNS},
}


def latest_position_order() -> list[Column]:
    """Return the newest-first sort order for positions. A null creation time counts as newest."""
    return [
        F.desc_nulls_last("vehicle_updated_at"),
        F.desc_nulls_first("position_created_at"),
        F.desc("position_id"),
    ]


def classify_vehicles(
    df: DataFrame, product_prefix: str = rules.PRODUCT_PREFIX
) -> DataFrame:
    """Add ``entity_type``, and ``abnormal_type`` for vehicles that are neither project nor product.

    Expects ``vehicle_id`` to be trimmed, with blanks converted to null.
    """
    vehicle_id = F.col("vehicle_id")
    entity_type = (
        F.when(F.trim("project_vehicle_no") != "", "project_vehicle")
        .when(vehicle_id.startswith(product_prefix), "product_vehicle")
        .otherwise("abnormal_vehicle")
    )
    abnormal_type = (
        F.when(vehicle_id.isNull(), "blank_vehicle_id_with_carrier")
        .when(vehicle_id == rules.EMPTY_VEHICLE_ID, "empty_vehicle_id_with_carrier")
        .otherwise("non_product_prefix")
    )
    classified = df.withColumn("entity_type", entity_type)
    return classified.withColumn("abnormal_type", F.when(_is_abnormal(), abnormal_type))


def join_carriers_to_orders(positions: DataFrame, orders: DataFrame) -> DataFrame:
    """Filter to positions with a carrier, trim ``vehicle_id`` and join each vehicle's order."""
    occupied = (
        positions.filter(~F.trim("carrier_id").isin(*rules.EMPTY_CARRIER_IDS))
        .withColumn("vehicle_id", trimmed_id("vehicle_id"))
        .withColumn("pin", order_pin("vehicle_id"))
    )
    if is_small(positions) and not is_small(orders):
        # Few orders are on the shop floor, so a broadcast semi join avoids shuffling the rest.
        pins = F.broadcast(occupied.select(F.col("pin").alias("composite_pin_no")))
        orders = orders.join(pins, "composite_pin_no", "left_semi")
    return lookup_join(occupied, deduplicate_orders_by_pin(orders), "pin", "id")


def carrier_positions(positions: DataFrame, orders: DataFrame) -> DataFrame:
    """``fct_position_current_all``: every position with a carrier, and the kind of body on it."""
    position_details = join_carriers_to_orders(positions, orders).select(
        F.col("id").alias("position_id"),
        "plc",
        "tag",
        "rb_index",
        F.concat_ws("", "plc", "rb_index").alias("full_rb_code"),
        "remark",
        "process_area",
        "carrier_id",
        "carrier_type",
        "vehicle_id",
        "project_vehicle_no",
        "body_type",
        "color_code",
        "platform_code",
        "black_roof_flag",
        "rework_flag",
        "raw_data",
        "position_created_at",
        "vehicle_updated_at",
    )
    return classify_vehicles(position_details)


def vehicle_positions(carriers: DataFrame) -> DataFrame:
    """Build ``fct_vehicle_position_current``: the latest position per product or project vehicle."""
    normal_vehicles = carriers.filter(~_is_abnormal()).drop(
        "entity_type", "abnormal_type"
    )
    return first_per_key(normal_vehicles, ["vehicle_id"], latest_position_order())


def with_abnormal_reason(carriers: DataFrame) -> DataFrame:
    """Add ``abnormal_reason``, the shop-floor label for ``abnormal_type``."""
    return carriers.withColumn(
        "abnormal_reason", code_to_label("abnormal_type", rules.ABNORMAL_REASONS)
    )


def abnormal_positions(carriers: DataFrame) -> DataFrame:
    """Build ``fct_abnormal_vehicle_current``. Not deduplicated, as test bodies can share an id."""
    return with_abnormal_reason(carriers.filter(_is_abnormal()))


def build_detection_fact(summary: DataFrame, *extra_columns: Column) -> DataFrame:
    """Build ``fct_vehicle_defect_detection``: every inspection that has a vehicle id."""
    return filter_identified_inspections(summary).select(
        "history_id",
        "vehicle_id",
        "model",
        "type_name",
        "black_roof",
        F.col("date_time").alias("detect_time"),
        "color_code",
        "tunnel",
        "cycle_no",
        *COUNT_COLUMNS,
        *extra_columns,
    )


def with_inspections(bodies: DataFrame, summary: DataFrame) -> DataFrame:
    """Build ``fct_vehicle_defect_enriched`` by left joining bodies to their inspections.

    Serial numbers are matched without trimming. ``has_defect_record`` is true for any row with an
    inspection, even one with no defects. Inspection columns missing from ``summary`` are omitted.
    """
    aliases = {"serial_number": "vehicle_id", **INSPECTION_COLUMNS}
    available_columns = [name for name in aliases if name in summary.columns]
    inspections = summary.select(
        *(F.col(name).alias(aliases[name]) for name in available_columns)
    )
    joined = fan_out(bodies, inspections, "vehicle_id", "history_id")
    return joined.withColumn("has_defect_record", F.col("history_id").isNotNull())


def _is_abnormal() -> Column:
    return F.col("entity_type") == "abnormal_vehicle"
