-- uses: raw_devices
SELECT config_key,
    row_number() OVER (PARTITION BY config_key ORDER BY file_id, d.device_no)::INT AS device_no,
    file_id, device ->> 'tag' AS tag, device ->> 'RBindex' AS rb_index, kind = 'draft' AS is_added
FROM raw_devices AS d
WHERE kind = 'active'
    OR config_key NOT IN (SELECT config_key FROM device_lists WHERE kind = 'active')
