-- uses: device_lists
SELECT file_id, kind, figures.file_id IS NOT NULL AS is_readable, figures.* EXCLUDE (file_id),
    declared_total = device_count AS totals_match
FROM json_documents
LEFT JOIN (
    SELECT file_id,
        coalesce(sum(json_array_length(items)), 0)::BIGINT AS device_count,
        count(config_key) AS plc_count,
        coalesce(string_agg(config_key, ',' ORDER BY config_key), '') AS plc_list,
        any_value(document ->> '$.metadata.totalDevices')::BIGINT AS declared_total
    FROM json_documents LEFT JOIN device_lists USING (file_id)
    WHERE json_type(document, '$.config') = 'OBJECT'
    GROUP BY file_id
) AS figures USING (file_id)
WHERE kind IN ('active', 'draft')
