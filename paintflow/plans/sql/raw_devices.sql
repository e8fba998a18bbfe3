-- uses: device_lists
SELECT file_id, kind, config_key, plc_no, device_no::INT AS device_no, device
FROM device_lists, unnest(items::JSON[]) WITH ORDINALITY AS d(device, device_no)
