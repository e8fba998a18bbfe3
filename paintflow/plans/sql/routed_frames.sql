-- uses: parsed_frames, read_device_configs
SELECT f.*, p.id AS position_id, target IS NOT NULL AS is_carrier,
    CASE
        WHEN problem IS NOT NULL THEN problem
        WHEN is_carrier AND (
            value_type = 'VARCHAR' AND value_text <> ''
            OR value_type IN ('BIGINT', 'UBIGINT') AND value_text <> '0'
        ) IS NOT TRUE THEN 'bad_carrier_value'
        WHEN NOT is_carrier AND (value_type = 'VARCHAR' AND length(value_text) = 30) IS NOT TRUE
            THEN 'bad_body_value'
        WHEN p.id IS NULL THEN 'unknown_position'
        ELSE 'accepted'
    END AS outcome
FROM parsed_frames AS f
LEFT JOIN (
    SELECT '.' || regexp_replace(tag_carrier_id, '^[^.]*\.', '') AS carrier_tag,
        '.' || regexp_replace(last(tag ORDER BY file_id, plc_no, device_no), '^[^.]*\.', '')
            AS target
    FROM read_device_configs
    WHERE kind = 'active' AND tag_carrier_id <> ''
    GROUP BY ALL
) ON carrier_tag = address
LEFT JOIN rb_positions AS p ON p.tag = coalesce(target, address)
