-- uses: fct_vehicle_position_current, latest_inspection, rebuild_body_registry, code_names
SELECT vehicle_id,
    ifnull(tracked.body_type, body.body_type) AS body_type,
    body_names[ifnull(tracked.body_type, body.body_type)] AS tracking_type_name,
    model AS defect_model, type_name AS defect_type_name,
    ifnull(tracked.platform_code, body.platform_code) AS platform_code,
    platform_names[ifnull(tracked.platform_code, body.platform_code)] AS platform_name,
    coalesce(tracked.color_code, inspected.color_code, body.color_code) AS color_code,
    color_names[coalesce(tracked.color_code, inspected.color_code, body.color_code)] AS color_name,
    (
        list_has_any([tracked.black_roof_flag, body.black_roof_flag], ['1', 'Y', 'y', 'T', 't'])
        OR contains(black_roof, '黑')
    ) IS TRUE AS is_black_roof,
    (body.rework_flag = '1') IS TRUE AS is_rework, history_id IS NOT NULL AS has_defect_record,
    tracked.black_roof_flag AS black_roof_raw_tracking, black_roof AS black_roof_raw_defect,
    vehicle_updated_at AS tracking_last_seen_at, detect_time AS defect_last_seen_at,
    COLUMNS('^(.*_seen_at|.*_rw_station|station_pass_count|reserved_.)$') AS 'carbody_\1',
    retention_checkpoint_station, retention_checkpoint_pass_at, body.project_vehicle_no,
    COLUMNS('^(position_id|carrier_id|carrier_type)$') AS 'current_\1',
    process_area AS current_process_area, full_rb_code AS current_full_rb_code,
    vehicle_updated_at AS current_position_updated_at
FROM fct_vehicle_position_current AS tracked
FULL JOIN latest_inspection AS inspected USING (vehicle_id)
FULL JOIN rebuild_body_registry AS body USING (vehicle_id), code_names
