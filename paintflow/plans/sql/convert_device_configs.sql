-- uses: raw_devices
WITH converted AS (
    SELECT file_id, config_key, plc_no, device_no,
        coalesce(device ->> 'id', '') AS device_id,
        coalesce(device ->> 'type', 'advise') AS device_type,
        coalesce(device ->> 'plc', '') AS plc,
        coalesce(device ->> 'tag', '') AS tag,
        coalesce(device ->> 'RBindex', '') AS rb_index,
        '' AS remark, '待填充' AS process_area, 'Topcoat Skid' AS carrier_type,
        coalesce(device ->> 'DataSkidNo', device ->> 'tagSkidNo', device ->> 'tag_carrier_id', '')
            AS tag_carrier_id
    FROM raw_devices
    WHERE kind = 'draft'
)
SELECT *
FROM converted
JOIN (
    SELECT file_id, count(*) AS total_devices,
        coalesce(string_agg(DISTINCT plc, ',' ORDER BY plc) FILTER (plc <> ''), '') AS plc_list
    FROM converted
    GROUP BY file_id
) USING (file_id)
