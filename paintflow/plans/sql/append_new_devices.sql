-- uses: read_device_configs
SELECT config_key,
    row_number() OVER (PARTITION BY config_key ORDER BY kind, file_id, d.device_no)::INT
        AS device_no,
    file_id, tag, rb_index, kind = 'draft' AS is_added
FROM (
    SELECT * FROM read_device_configs
    QUALIFY kind = 'active' OR tag <> ''
        AND row_number() OVER (PARTITION BY tag ORDER BY kind, file_id, plc_no, device_no) = 1
) AS d
