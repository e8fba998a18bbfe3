-- uses: fct_vehicle_defect_enriched, fct_vehicle_position_current, code_names
SELECT vehicle_id, history_id, COLUMNS('^defect_'), detect_time, tunnel, cycle_no,
    COLUMNS('_defect_count$'), has_defect_record,
    body_type, body_names[body_type] AS tracking_type_name,
    color_code AS tracking_color_code, color_names[color_code] AS tracking_color_name,
    platform_code, platform_names[platform_code] AS platform_name,
    black_roof_flag, rework_flag, project_vehicle_no,
    COLUMNS('^(.*_seen_at|.*_rw_station|station_pass_count|retention_.*)$') AS 'carbody_\1',
    place.* EXCLUDE (vehicle_id)
FROM code_names, fct_vehicle_defect_enriched
LEFT JOIN (
    SELECT vehicle_id, process_area, plc, rb_index, full_rb_code, carrier_id, carrier_type,
        carrier_names[carrier_type] AS carrier_type_name_cn, position_created_at, vehicle_updated_at
    FROM fct_vehicle_position_current, code_names
) AS place USING (vehicle_id)
