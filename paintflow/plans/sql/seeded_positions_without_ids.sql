-- uses: read_device_configs
SELECT * EXCLUDE (id), false AS is_new FROM rb_positions
UNION ALL BY NAME
SELECT plc, tag, rb_index, remark, process_area, carrier_id, carrier_type,
    TIMESTAMPTZ '2026-05-31 12:00:00+08' AS position_created_at, true AS is_new
FROM read_device_configs
WHERE kind = 'active' AND tag <> '' AND tag NOT IN (SELECT tag FROM rb_positions)
QUALIFY row_number() OVER (PARTITION BY tag ORDER BY file_id, plc_no, device_no) = 1
