"""Warehouse table and column comments, shown to SQL users in the catalog."""

from paintflow import rules

_MULTIPLE_ROWS_NOTE = (
    "A vehicle can have several rows, so count vehicles by distinct vehicle_id."
)

TABLE_COMMENTS = {
    "live_position_overview": "One row per position with a carrier, as of the last frame.",
    "body_registry": "One row per body that has passed a read/write station.",
    "defect_summary": "One row per inspection, with its defects counted per body zone.",
    "fct_position_current_all": "One row per conveyor position that holds a carrier.",
    "fct_vehicle_position_current": "One row per product or project vehicle on the conveyor.",
    "fct_abnormal_vehicle_current": "One row per position whose carrier holds no regular vehicle.",
    "fct_vehicle_defect_detection": f"One row per inspection that names a vehicle. {_MULTIPLE_ROWS_NOTE}",
    "fct_vehicle_defect_enriched": (
        f"One row per inspection of a registered body, or one for a body with none. {_MULTIPLE_ROWS_NOTE}"
    ),
    "dim_process_area": "One row per process area.",
    "dim_vehicle_profile": "One row per vehicle known to tracking, inspection or the registry.",
    "mart_vehicle_quality_360": (
        "One row per inspection of a registered body, or one for a body with none, with the "
        f"body's history and its current position (not that at inspection time). {_MULTIPLE_ROWS_NOTE}"
    ),
    "mart_abnormal_vehicle_current": (
        "One row per position whose carrier holds no regular vehicle, with readable names."
    ),
    "mart_position_current_overview": (
        "One row per position that holds a carrier, with its status, flags and readable names."
    ),
}

_BODY_COMMENTS = {
    "first_seen_at": "Time of the body's first station pass.",
    "last_seen_at": "Time of the body's last station pass.",
    "first_rw_station": "Read/write station of the body's first pass.",
    "last_rw_station": "Read/write station of the body's last pass.",
    "first_body_type": "Body type reported with the first pass.",
    "last_body_type": "Body type reported with the last pass.",
    "station_pass_count": "Number of the body's passes, repeated reads included.",
    "reserved_1": "First reserved flag of the body's telegram.",
    "reserved_2": "Second reserved flag of the body's telegram.",
    "retention_checkpoint_station": "Last checkpoint that the body passed, for finding hold-ups.",
    "retention_checkpoint_pass_at": "Time at which the body passed its last checkpoint.",
}
_POSITION_COMMENTS = {
    "position_id": "Id of the conveyor position.",
    "plc": "Controller (PLC) of the position.",
    "tag": "Tag under which the controller reports the position's body.",
    "rb_index": "Index of the position within its controller; it repeats across controllers.",
    "full_rb_code": "Controller and index together: the position's name on the shop floor.",
    "remark": "Free text about the position.",
    "process_area": "Process area of the position.",
    "carrier_id": "Number of the skid or hanger on the position.",
    "carrier_type": "Code of the carrier's type.",
    "raw_data": "The position's last body value, as the controller sent it.",
    "position_created_at": "Time at which the position was set up.",
    "vehicle_updated_at": "Time of the position's last body or carrier update.",
}
_INSPECTION_COMMENTS = {
    "model": "Model number reported by the inspection.",
    "type_name": "Name of the inspected model; null if the model is not mapped.",
    "black_roof": "Roof text of the inspected model; it contains 黑 for a black roof alone.",
}

COLUMN_COMMENTS = {
    **_BODY_COMMENTS,
    **{f"carbody_{name}": comment for name, comment in _BODY_COMMENTS.items()},
    **_POSITION_COMMENTS,
    **{
        f"current_{name}": f"{comment} Null off the line."
        for name, comment in _POSITION_COMMENTS.items()
    },
    **_INSPECTION_COMMENTS,
    **{f"defect_{name}": comment for name, comment in _INSPECTION_COMMENTS.items()},
    **{
        f"station_{station}_defect_count": f"Defects on the {zone.replace('_', ' ')}."
        for station, zone in rules.BODY_ZONES.items()
    },
    "total_defect_count": "Defects on all five body zones; null without an inspection.",
    "history_id": "Id of the inspection; null for a body that has none.",
    "serial_number": "Vehicle id as the inspection read it, untrimmed.",
    "date_time": "Time of the inspection.",
    "detect_time": "Time of the inspection.",
    "defect_last_seen_at": "Time of the vehicle's latest inspection.",
    "defect_color_code": "Colour code reported by the inspection.",
    "tunnel": "Light tunnel in which the body was inspected.",
    "cycle_no": "Which of the body's inspections this is, from 1.",
    "has_defect_record": "Whether there is an inspection, even one that found no defects.",
    "vehicle_id": "Id of the body, which becomes the vehicle.",
    "project_vehicle_no": "Number of the project order for a pre-series body, else null.",
    "body_type": "Code of the body type.",
    "tracking_type_name": "Name of the body type.",
    "platform_code": "Code of the platform.",
    "platform_name": "Name of the platform.",
    "color_code": "Code of the colour.",
    "color_name": "Name of the colour.",
    "tracking_color_code": "Code of the colour in the body's telegram.",
    "tracking_color_name": "Name of the colour that tracking reports.",
    "black_roof_flag": "Black-roof flag as sent; 1, Y, y, T and t mean yes.",
    "black_roof_raw_tracking": "Black-roof flag as the conveyor sent it.",
    "black_roof_raw_defect": "Roof text of the latest inspection's model.",
    "is_black_roof": "Whether the body has a black roof.",
    "rework_flag": "Rework flag as sent.",
    "is_rework": "Whether the body is marked for rework.",
    "tracking_last_seen_at": "Time at which the conveyor last reported the vehicle.",
    "current_position_updated_at": "Time of the current position's last update.",
    "entity_type": "One of project_vehicle, product_vehicle and abnormal_vehicle.",
    "entity_type_name": "The entity type as shown on the shop floor.",
    "abnormal_type": "Code for why the carrier holds no regular vehicle, else null.",
    "abnormal_reason": "The abnormal type as shown on the shop floor.",
    "vehicle_status_code": "The abnormal type if there is one, else the entity type.",
    "vehicle_status_name": "The status as shown on the shop floor.",
    "carrier_type_name_cn": "Name of the carrier's type.",
    "process_area_name": "Name of the process area.",
    "process_area_description": "Description of the position's process area.",
    "process_area_sort_order": "Place of the position's area in the process.",
    "source_area_id": "Id of the area in the tracking database.",
    "description": "Description of the area.",
    "sort_order": "Place of the area in the process.",
    "created_at": "Time at which the source row was created.",
    "updated_at": "Time at which the source row was last changed.",
    "etl_loaded_at": "Time of the run that loaded the row.",
    "partition_no": "Storage partition of the row; it has no meaning in the plant.",
}
