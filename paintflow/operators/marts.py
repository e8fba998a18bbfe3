"""The three data marts: denormalized facts with display names, for single-table queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow import rules
from paintflow.functions.vehicles import is_flag_set, code_to_label
from paintflow.operators.dictionaries import with_code_names
from paintflow.operators.dimensions import PASS_HISTORY_COLUMNS
from paintflow.operators.facts import (
    INSPECTION_COLUMNS,
    with_abnormal_reason,
    with_inspections,
)
from paintflow.operators.joins import lookup_join

_CODE_NAME_LOOKUPS = {
    "carrier_type_name_cn": ("carrier", "carrier_type"),
    "tracking_type_name": ("body", "body_type"),
    "tracking_color_name": ("color", "color_code"),
    "platform_name": ("platform", "platform_code"),
}
_LOCATION_COLUMNS = (
    "process_area",
    "plc",
    "rb_index",
    "full_rb_code",
    "carrier_id",
    "carrier_type",
)
_LOCATION_TIME_COLUMNS = ("position_created_at", "vehicle_updated_at")
_POSITION_MART_COLUMNS = (
    "position_id",
    "vehicle_id",
    "project_vehicle_no",
    "abnormal_type",
    "abnormal_reason",
    "process_area",
    "process_area_description",
    "process_area_sort_order",
    "carrier_id",
    "carrier_type",
    "carrier_type_name_cn",
    "plc",
    "rb_index",
    "full_rb_code",
    "remark",
    "body_type",
    "tracking_type_name",
    "color_code",
    "tracking_color_name",
    "platform_code",
    "platform_name",
    "black_roof_flag",
    "rework_flag",
    "position_created_at",
    "vehicle_updated_at",
)


def build_vehicle_quality(
    registry: DataFrame, summary: DataFrame, positions: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """``mart_vehicle_quality_360``: the enriched fact with names and the *current* position.

    Everything that depends on the body alone is joined before its inspections multiply the rows.
    """
    with_location = registry.join(_select_locations(positions), "vehicle_id", "left")
    bodies = with_code_names(
        with_location, dictionary, _CODE_NAME_LOOKUPS, "vehicle_id"
    )
    return _select_quality_columns(with_inspections(bodies, summary))


def build_vehicle_quality_from_fact(
    enriched: DataFrame, positions: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Build the same mart as ``build_vehicle_quality`` from an already stored enriched fact."""
    row_id = F.struct("vehicle_id", "history_id")
    with_location = lookup_join(
        enriched, _select_locations(positions), "vehicle_id", row_id
    )
    return _select_quality_columns(
        with_code_names(with_location, dictionary, _CODE_NAME_LOOKUPS, row_id)
    )


def _select_locations(positions: DataFrame) -> DataFrame:
    return positions.select("vehicle_id", *_LOCATION_COLUMNS, *_LOCATION_TIME_COLUMNS)


def _select_quality_columns(df: DataFrame) -> DataFrame:
    history_columns = (
        *PASS_HISTORY_COLUMNS,
        "retention_checkpoint_station",
        "retention_checkpoint_pass_at",
    )
    return df.select(
        "vehicle_id",
        *INSPECTION_COLUMNS.values(),
        "has_defect_record",
        "body_type",
        "tracking_type_name",
        F.col("color_code").alias("tracking_color_code"),
        "tracking_color_name",
        "platform_code",
        "platform_name",
        "black_roof_flag",
        "rework_flag",
        "project_vehicle_no",
        *(F.col(name).alias(f"carbody_{name}") for name in history_columns),
        *_LOCATION_COLUMNS,
        "carrier_type_name_cn",
        *_LOCATION_TIME_COLUMNS,
    )


def abnormal_vehicles(
    abnormal: DataFrame, areas: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Build ``mart_abnormal_vehicle_current``: the abnormal positions with display names."""
    return _enrich_positions(abnormal, areas, dictionary).select(
        *_POSITION_MART_COLUMNS
    )


def position_overview(
    carriers: DataFrame, areas: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Build ``mart_position_current_overview``: every position with a carrier, and its status."""
    entity_name = code_to_label("entity_type", rules.ENTITY_LABELS)
    return _enrich_positions(with_abnormal_reason(carriers), areas, dictionary).select(
        *_POSITION_MART_COLUMNS,
        "entity_type",
        entity_name.alias("entity_type_name"),
        F.coalesce("abnormal_type", "entity_type").alias("vehicle_status_code"),
        F.coalesce("abnormal_reason", entity_name).alias("vehicle_status_name"),
        "tag",
        is_flag_set("black_roof_flag").alias("is_black_roof"),
        is_flag_set("rework_flag").alias("is_rework"),
    )


def _enrich_positions(
    positions: DataFrame, areas: DataFrame, dictionary: DataFrame
) -> DataFrame:
    area_details = areas.groupBy(F.col("area_name").alias("process_area")).agg(
        F.min_by("description", "id").alias("process_area_description"),
        F.min_by("sort_order", "id").alias("process_area_sort_order"),
    )
    with_area = lookup_join(positions, area_details, "process_area", "position_id")
    return with_code_names(with_area, dictionary, _CODE_NAME_LOOKUPS, "position_id")
