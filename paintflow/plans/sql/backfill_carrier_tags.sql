-- uses: read_device_configs
SELECT file_id, plc_no, device_no, tag, d.tag_carrier_id AS old_carrier_tag,
    coalesce(offered, d.tag_carrier_id) AS tag_carrier_id,
    coalesce(offered <> d.tag_carrier_id, false) AS is_changed
FROM read_device_configs AS d
LEFT JOIN (
    SELECT device ->> 'tag' AS body_tag,
        last(device ->> 'DataSkidNo' ORDER BY file_id, plc_no, device_no) AS offered
    FROM raw_devices
    WHERE kind = 'draft' AND body_tag <> '' AND (device ->> 'DataSkidNo') <> ''
    GROUP BY ALL
) ON body_tag = tag
WHERE kind = 'active'
