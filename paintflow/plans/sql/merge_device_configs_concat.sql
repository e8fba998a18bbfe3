-- uses: raw_devices
SELECT config_key,
    row_number() OVER (PARTITION BY config_key ORDER BY file_id, d.device_no)::INT AS device_no,
    file_id, device ->> 'tag' AS tag, device ->> 'RBindex' AS rb_index,
    device ->> 'tag_carrier_id' AS tag_carrier_id, count(*) OVER () AS total_devices
FROM raw_devices AS d
WHERE kind = 'draft'
