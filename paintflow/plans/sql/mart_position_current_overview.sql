-- uses: fct_abnormal_vehicle_current, code_names
SELECT position_id, vehicle_id, project_vehicle_no, abnormal_type, abnormal_reason, process_area,
    description AS process_area_description, sort_order AS process_area_sort_order,
    carrier_id, carrier_type, carrier_names[carrier_type] AS carrier_type_name_cn,
    plc, rb_index, full_rb_code, remark, body_type, body_names[body_type] AS tracking_type_name,
    color_code, color_names[color_code] AS tracking_color_name,
    platform_code, platform_names[platform_code] AS platform_name,
    black_roof_flag, rework_flag, position_created_at, vehicle_updated_at, entity_type,
    MAP {
        'project_vehicle': '项目车', 'product_vehicle': '产品车(量产车)', 'abnormal_vehicle': '异常车'
    }[entity_type] AS entity_type_name,
    ifnull(abnormal_type, entity_type) AS vehicle_status_code,
    ifnull(abnormal_reason, entity_type_name) AS vehicle_status_name, tag,
    regexp_full_match(black_roof_flag, '[1YyTt]') IS TRUE AS is_black_roof,
    regexp_full_match(rework_flag, '[1YyTt]') IS TRUE AS is_rework
FROM code_names, fct_position_current_all
LEFT JOIN (SELECT position_id, abnormal_reason FROM fct_abnormal_vehicle_current)
    USING (position_id)
LEFT JOIN process_areas ON area_name = process_area
