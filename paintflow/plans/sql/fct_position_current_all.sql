-- uses: order_of_pin
SELECT id AS position_id, plc, tag, rb_index, plc || rb_index AS full_rb_code, remark, process_area,
    carrier_id, carrier_type, vehicle_id, project_vehicle_no, body_type, color_code, platform_code,
    black_roof_flag, rework_flag, raw_data, position_created_at, vehicle_updated_at,
    if(
        trim(project_vehicle_no, ' ') <> '', 'project_vehicle',
        if(starts_with(vehicle_id, '782026'), 'product_vehicle', 'abnormal_vehicle')
    ) AS entity_type,
    CASE
        WHEN entity_type <> 'abnormal_vehicle' THEN NULL
        WHEN vehicle_id IS NULL THEN 'blank_vehicle_id_with_carrier'
        WHEN vehicle_id = '--------------' THEN 'empty_vehicle_id_with_carrier'
        ELSE 'non_product_prefix'
    END AS abnormal_type
FROM (SELECT * REPLACE (nullif(trim(vehicle_id, ' '), '') AS vehicle_id) FROM rb_positions)
LEFT JOIN order_of_pin ON composite_pin_no = vehicle_id[1:13]
WHERE trim(carrier_id, ' ') NOT IN ('', '0')
