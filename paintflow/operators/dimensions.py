"""Build the warehouse's process area and vehicle profile dimension tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow.functions.times import instant_literal
from paintflow.functions.vehicles import is_flag_set, indicates_black_roof
from paintflow.operators.defects import (
    select_profile_inspections,
    filter_identified_inspections,
)
from paintflow.operators.dictionaries import with_code_names
from paintflow.operators.merge import union_all

# Maps current position columns to their names in the vehicle profile.
CURRENT_POSITION_COLUMNS = {
    "position_id": "current_position_id",
    "carrier_id": "current_carrier_id",
    "carrier_type": "current_carrier_type",
    "process_area": "current_process_area",
    "full_rb_code": "current_full_rb_code",
    "vehicle_updated_at": "current_position_updated_at",
}
# Registry columns that get the ``carbody_`` prefix in the vehicle profile.
PASS_HISTORY_COLUMNS = (
    "first_seen_at",
    "last_seen_at",
    "first_rw_station",
    "last_rw_station",
    "station_pass_count",
)


def process_areas(areas: DataFrame, now: datetime) -> DataFrame:
    """Build ``dim_process_area``, including areas that no position references."""
    return areas.select(
        F.col("area_name").alias("process_area_name"),
        F.col("id").alias("source_area_id"),
        "description",
        "sort_order",
        "created_at",
        "updated_at",
        instant_literal(now).alias("etl_loaded_at"),
    )


def get_known_vehicle_ids(
    positions: DataFrame, summary: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the ids of vehicles with a profile: on the conveyor, inspected or in the registry."""
    sources = (positions, filter_identified_inspections(summary), registry)
    return union_all(source.select("vehicle_id") for source in sources).distinct()


def with_current_position(vehicles: DataFrame, positions: DataFrame) -> DataFrame:
    """Add the profile's ``current_`` columns to a table with one row per vehicle."""
    current_positions = positions.select(
        "vehicle_id", *CURRENT_POSITION_COLUMNS
    ).withColumnsRenamed(CURRENT_POSITION_COLUMNS)
    return vehicles.join(current_positions, "vehicle_id", "left")


def build_vehicle_profiles(
    positions: DataFrame, summary: DataFrame, registry: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """``dim_vehicle_profile``: one row per known vehicle.

    Where sources overlap, conveyor tracking wins over the latest inspection, and that over the
    registry. The rework flag and the project number are the registry's alone.
    """
    sources = {
        "tracked": positions,
        "inspected": select_profile_inspections(summary),
        "body": registry,
    }
    unioned = union_all(_as_struct(df, name) for name, df in sources.items())
    # A vehicle has at most one position and one registry row; its max inspection struct is the latest.
    merged = unioned.groupBy("vehicle_id").agg(
        *(F.max(name).alias(name) for name in sources)
    )
    code_cols = {
        "body_type": F.coalesce("tracked.body_type", "body.body_type"),
        "platform_code": F.coalesce("tracked.platform_code", "body.platform_code"),
        "color_code": F.coalesce(
            "tracked.color_code", "inspected.color_code", "body.color_code"
        ),
    }
    name_lookups = {
        "tracking_type_name": ("body", "body_type"),
        "platform_name": ("platform", "platform_code"),
        "color_name": ("color", "color_code"),
    }
    is_black_roof = (
        is_flag_set("tracked.black_roof_flag")
        | is_flag_set("body.black_roof_flag")
        | indicates_black_roof("inspected.black_roof")
    )
    carbody_cols = (*PASS_HISTORY_COLUMNS, "reserved_1", "reserved_2")
    return with_code_names(
        merged.withColumns(code_cols), dictionary, name_lookups, "vehicle_id"
    ).select(
        "vehicle_id",
        "body_type",
        "tracking_type_name",
        F.col("inspected.model").alias("defect_model"),
        F.col("inspected.type_name").alias("defect_type_name"),
        "platform_code",
        "platform_name",
        "color_code",
        "color_name",
        is_black_roof.alias("is_black_roof"),
        F.col("body.rework_flag").eqNullSafe("1").alias("is_rework"),
        F.col("inspected").isNotNull().alias("has_defect_record"),
        F.col("tracked.black_roof_flag").alias("black_roof_raw_tracking"),
        F.col("inspected.black_roof").alias("black_roof_raw_defect"),
        F.col("tracked.vehicle_updated_at").alias("tracking_last_seen_at"),
        F.col("inspected.detect_time").alias("defect_last_seen_at"),
        *(F.col(f"body.{name}").alias(f"carbody_{name}") for name in carbody_cols),
        "body.retention_checkpoint_station",
        "body.retention_checkpoint_pass_at",
        "body.project_vehicle_no",
        *(
            F.col(f"tracked.{old}").alias(new)
            for old, new in CURRENT_POSITION_COLUMNS.items()
        ),
    )


def _as_struct(df: DataFrame, name: str) -> DataFrame:
    fields = ", ".join(f"`{column}`" for column in df.columns if column != "vehicle_id")
    return df.selectExpr("vehicle_id", f"struct({fields}) AS {name}")
