-- uses: raw_devices
SELECT file_id, kind, config_key, plc_no, device_no,
    coalesce(device ->> 'id', '') AS device_id,
    coalesce(device ->> 'type', 'advise') AS device_type,
    coalesce(device ->> 'plc', config_key) AS plc,
    coalesce(device ->> 'tag', '') AS tag,
    coalesce(device ->> 'RBindex', '') AS rb_index,
    coalesce(device ->> 'remark', '') AS remark,
    coalesce(device ->> 'process_area', '') AS process_area,
    coalesce(device ->> 'carrier_type', '') AS carrier_type,
    coalesce(device ->> 'tag_carrier_id', '') AS tag_carrier_id,
    coalesce(device ->> 'carrier_id', '') AS carrier_id
FROM raw_devices
