"""Table definitions, dependencies and watermark helpers for the jobs."""

from paintflow import rules
from paintflow.schemas import REGISTRY_SCHEMA
from paintflow.sources.store import Run, Snapshot, Table

# Ids are assigned sequentially, so rows that change together have adjacent ids. Vehicles are
# clustered by their id prefix, which an order's PIN shares; misread ids are hash-partitioned.
_VEHICLE_ID_PREFIX_EXPR = f"rtrim(left(ltrim(vehicle_id), {rules.BODY_RANGE_DIGITS}))"
_BODY_CLUSTER_EXPR = (
    f"if({_VEHICLE_ID_PREFIX_EXPR} RLIKE '^{rules.BODY_PREFIX}[0-9]*$', try_cast({_VEHICLE_ID_PREFIX_EXPR} AS bigint), "
    f"pmod(xxhash64({_VEHICLE_ID_PREFIX_EXPR}), {rules.MISREAD_ID_PARTITIONS}))"
)
_INSPECTION_CLUSTER_EXPR = f"history_id DIV {rules.INSPECTION_RANGE_IDS}"

# Conveyor tracking and master data.
POSITIONS = Table("positions", ("id",), f"id DIV {rules.POSITION_RANGE_IDS}")
PROCESS_AREAS = Table("process_areas", ("id",))
CODE_DICTIONARY = Table("code_dictionary", ("id",))
MODEL_MAP = Table("model_map", ("model",))
POSITION_HISTORY = Table("position_history", ("position_id", "first_seq"))
LIVE_OVERVIEW = Table(
    "live_position_overview",
    ("position_id",),
    f"position_id DIV {rules.POSITION_RANGE_IDS}",
)
ORDER_PINS = Table("order_pins", ("project_vehicle_no",))
AREA_OCCUPANCY = Table("hourly_area_occupancy", ("snapshot_at", "process_area"))

# Station passes.
PASSES = Table("station_passes", ("id",))
ORDERS = Table("project_orders", ("project_vehicle_no",))
REGISTRY = Table("body_registry", ("vehicle_id",), _BODY_CLUSTER_EXPR)
LIVE_REGISTRY = Table("live_body_registry", ("vehicle_id",), _BODY_CLUSTER_EXPR)
LIVE_ORDERS = Table("live_project_orders", ("project_vehicle_no",))
THROUGHPUT = Table(
    "station_throughput",
    ("rw_station_id", "hour_start"),
    "year(hour_start) * 12 + month(hour_start)",
)
DAILY_PRODUCTION = Table("daily_production_report", ("body_type", "plant_day"))

# Inspections.
INSPECTIONS = Table("inspections", ("history_id",))
SUMMARY = Table("defect_summary", ("history_id",), _INSPECTION_CLUSTER_EXPR)
PENDING_DEFECT_COUNTS = Table(
    "defects_without_inspection", ("history_id",), _INSPECTION_CLUSTER_EXPR
)

# Warehouse: landing tables, facts, dimensions and marts.
LANDED_POSITIONS = Table("landed_positions", ("id",))
LANDED_AREAS = Table("landed_process_areas", ("id",))
LANDED_CODES = Table("landed_code_dictionary", ("id",))
CARRIER_POSITIONS = Table("fct_position_current_all", ("position_id",))
VEHICLE_POSITIONS = Table("fct_vehicle_position_current", ("vehicle_id",))
ABNORMAL_POSITIONS = Table("fct_abnormal_vehicle_current", ("position_id",))
DETECTIONS = Table("fct_vehicle_defect_detection", ("history_id",), _BODY_CLUSTER_EXPR)
ENRICHED = Table(
    "fct_vehicle_defect_enriched", ("vehicle_id", "history_id"), _BODY_CLUSTER_EXPR
)
RECOMPUTED_BODIES = Table("recomputed_bodies", ("vehicle_id",))
AREA_DIMENSION = Table("dim_process_area", ("process_area_name",))
VEHICLE_PROFILES = Table("dim_vehicle_profile", ("vehicle_id",), _BODY_CLUSTER_EXPR)
QUALITY_MART = Table(
    "mart_vehicle_quality_360", ("vehicle_id", "history_id"), _BODY_CLUSTER_EXPR
)
ABNORMAL_MART = Table("mart_abnormal_vehicle_current", ("position_id",))
OVERVIEW_MART = Table("mart_position_current_overview", ("position_id",))
FRESHNESS = Table("source_freshness", ("source_name",))
MARTS = (QUALITY_MART, ABNORMAL_MART, OVERVIEW_MART)
WAREHOUSE_TABLES = (
    REGISTRY,
    SUMMARY,
    CARRIER_POSITIONS,
    VEHICLE_POSITIONS,
    ABNORMAL_POSITIONS,
    DETECTIONS,
    ENRICHED,
    AREA_DIMENSION,
    VEHICLE_PROFILES,
    *MARTS,
)

# Maps each table to its upstream tables, whose changes are propagated to it.
# A mart's first dependency is its fact table.
TABLE_DEPENDENCIES = {
    LIVE_OVERVIEW: (POSITIONS, ORDER_PINS, PROCESS_AREAS, CODE_DICTIONARY),
    LIVE_REGISTRY: (LIVE_ORDERS,),
    REGISTRY: (ORDERS,),
    CARRIER_POSITIONS: (LANDED_POSITIONS, ORDERS),
    VEHICLE_POSITIONS: (CARRIER_POSITIONS,),
    ABNORMAL_POSITIONS: (CARRIER_POSITIONS,),
    DETECTIONS: (SUMMARY,),
    ENRICHED: (REGISTRY, DETECTIONS),
    AREA_DIMENSION: (LANDED_AREAS,),
    VEHICLE_PROFILES: (REGISTRY, DETECTIONS, VEHICLE_POSITIONS, LANDED_CODES),
    QUALITY_MART: (ENRICHED, VEHICLE_POSITIONS, LANDED_CODES),
    ABNORMAL_MART: (ABNORMAL_POSITIONS, LANDED_AREAS, LANDED_CODES),
    OVERVIEW_MART: (CARRIER_POSITIONS, LANDED_AREAS, LANDED_CODES),
    FRESHNESS: (LANDED_POSITIONS, SUMMARY),
}

# Quarantined input, with the rejection reason.
REJECTED_FRAMES = Table("rejected_frames", ("seq",))
REJECTED_ROWS = Table("rejected_rows")
SKIPPED_ENTRIES = Table("skipped_dictionary_entries")
SKIPPED_MODELS = Table("skipped_model_entries")
DEVICE_FAULTS = Table("device_faults", ("file_id", "plc_no", "device_no"))
FILE_VERDICTS = Table("device_file_verdicts", ("file_id",))

STORED_REGISTRY_SCHEMA = f"{REGISTRY_SCHEMA}, etl_loaded_at timestamp"
# The detection fact table also stores the raw serial number, but this column is not published.
RAW_SERIAL = "raw_serial"


def get_watermark(snapshot: Snapshot, table: Table) -> int | None:
    """Return the highest source id ingested into a table, or None if nothing has been ingested."""
    return snapshot.marks.get(f"{table.name}.watermark")


def set_watermark(run: Run, table: Table, value: int | None) -> None:
    run.marks[f"{table.name}.watermark"] = value
