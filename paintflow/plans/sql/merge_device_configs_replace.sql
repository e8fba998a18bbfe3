-- uses: read_device_configs
SELECT d.config_key, device_no, file_id, device_id,
    coalesce(device ->> 'type', '') AS device_type, coalesce(device ->> 'plc', '') AS plc,
    tag, rb_index, remark, process_area, carrier_type, tag_carrier_id
FROM read_device_configs AS d JOIN raw_devices USING (file_id, plc_no, device_no)
WHERE file_id = (
    SELECT max(l.file_id) FROM device_lists AS l
    WHERE l.kind = 'draft' AND l.config_key = d.config_key
)
