-- uses: inspected_bodies, fct_vehicle_position_current, json_documents
SELECT check_name, expected::BIGINT AS expected_rows, actual::BIGINT AS actual_rows,
    actual_rows - expected_rows AS difference, actual = expected AS passed
FROM (
    VALUES (
        'passes_vs_registry', (SELECT count(*) FROM body_passes),
        (SELECT ifnull(sum(station_pass_count), 0) FROM rebuild_body_registry)
    ), (
        'summary_vs_detection', (SELECT count(*) FROM inspections),
        (SELECT count(*) FROM inspections WHERE trim(serial_number, ' ') <> '')
    ), (
        'detection_vs_enriched',
        (SELECT count(*) FROM inspections WHERE trim(serial_number, ' ') <> ''),
        (SELECT count(*) FROM inspected_bodies)
    ), (
        'carriers_vs_classified', (SELECT count(*) FROM fct_position_current_all),
        (SELECT count(*) FROM fct_vehicle_position_current)
            + (SELECT count(abnormal_type) FROM fct_position_current_all)
    ), (
        'config_vs_positions', (
            SELECT ifnull(sum((document ->> '$.metadata.totalDevices')::BIGINT), 0)
            FROM json_documents WHERE kind = 'active'
        ),
        (SELECT count(*) FROM rb_positions)
    )
) AS figures(check_name, expected, actual)
