"""Schemas for the source tables, the body registry and the defect summary.

``timestamp`` columns are absolute instants. ``timestamp_ntz`` columns are in plant local time.
"""

_ORDERS_SCHEMA = """
    project_vehicle_no string, file_name string, project_stage string, block_no int,
    code_6bit string, color_interior string, kom_no string, knr_no string, pin_no string,
    pin_prefix string, composite_pin_no string, created_at timestamp, updated_at timestamp"""

SOURCE_SCHEMAS = {
    "station_passes": """
        id bigint, date_evt timestamp_ntz, shift_nr bigint, rw_station_id string,
        rw_station_status bigint, skid_id string, skid_type string, skid_is_empty bigint,
        body_id string, body_type string, mds_data string, mds_telegram_type string,
        fk_erp_hist_id bigint, cycle_num string, production_segment_id bigint,
        etl_modify_date timestamp_ntz, etl_source_id bigint""",
    "tag_frames": "seq bigint, received_at timestamp, message string",
    "inspections": """
        history_id bigint, model bigint, serial_number string, date_time timestamp_ntz,
        color_code string, tunnel int, cycle_no int, finished boolean, repaired boolean""",
    "defect_details": """
        history_id bigint, defect int, station int, panel int, zone_no int, hit_count int,
        x_layout int, y_layout int, camera int, diameter double, size_px double, d_mesh double,
        subtype int, subtype_manual int, observations string, written_at timestamp_ntz""",
    "rb_positions": """
        id bigint, plc string, tag string, rb_index string, remark string, process_area string,
        carrier_id string, carrier_type string, vehicle_id string, body_type string,
        color_code string, platform_code string, black_roof_flag string, rework_flag string,
        reserved_1 string, reserved_2 string, raw_data string, position_created_at timestamp,
        vehicle_updated_at timestamp""",
    "config_files": "file_id bigint, kind string, file_name string, json_text string",
    "project_orders": _ORDERS_SCHEMA,
    "landed_orders": _ORDERS_SCHEMA,
    "refresh_log": """
        id bigint, job_name string, source_db_host string, source_db_name string,
        started_at timestamp, finished_at timestamp, status string, candidate_count bigint,
        upserted_count bigint, batch_min_history_id bigint, batch_max_history_id bigint,
        watermark_before bigint, watermark_after bigint, message string""",
    "model_map": "model bigint, type_name string, black_roof string",
    "process_areas": """
        id bigint, area_name string, description string, sort_order int, created_at timestamp,
        updated_at timestamp""",
    "code_dictionary": """
        id bigint, kind string, code string, code_name string, description string, sort_order int,
        is_defined boolean, first_seen timestamp, created_at timestamp, updated_at timestamp""",
}

REGISTRY_SCHEMA = """
    vehicle_id string, first_seen_at timestamp, last_seen_at timestamp, first_rw_station string,
    last_rw_station string, first_body_type string, last_body_type string,
    station_pass_count bigint, body_type string, platform_code string, color_code string,
    black_roof_flag string, rework_flag string, reserved_1 string, reserved_2 string,
    retention_checkpoint_station string, retention_checkpoint_pass_at timestamp,
    project_vehicle_no string"""

SUMMARY_SCHEMA = """
    history_id bigint, model bigint, type_name string, black_roof string, serial_number string,
    date_time timestamp, color_code string, tunnel int, cycle_no int,
    station_1_defect_count bigint, station_2_defect_count bigint, station_3_defect_count bigint,
    station_4_defect_count bigint, station_5_defect_count bigint, total_defect_count bigint"""


def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names from one of the DDL schema strings above."""
    return tuple(field.split()[0] for field in schema.split(","))


POSITION_COLUMNS = column_names(SOURCE_SCHEMAS["rb_positions"])
REGISTRY_COLUMNS = column_names(REGISTRY_SCHEMA)
SUMMARY_COLUMNS = column_names(SUMMARY_SCHEMA)

# Offsets of a chunk in a large document: the number of preceding keys and of items under its key.
CHUNK_OFFSET_COLUMNS = ("plc_offset", "device_offset")
