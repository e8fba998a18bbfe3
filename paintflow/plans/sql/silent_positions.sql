-- uses: routed_frames
WITH active AS (SELECT * FROM read_device_configs WHERE kind = 'active')
SELECT id AS position_id, plc, p.tag, process_area,
    CASE
        WHEN p.tag NOT LIKE '.%' THEN 'tag_without_leading_dot'
        WHEN p.tag IN (
            SELECT '.' || regexp_replace(tag_carrier_id, '^[^.]*\.', '')
            FROM active WHERE tag_carrier_id <> ''
        ) THEN 'tag_taken_as_carrier_tag'
        WHEN count(seq) > 0 THEN 'only_bad_values'
        WHEN p.tag IN (SELECT '.' || regexp_replace(active.tag, '^[^.]*\.', '') FROM active)
            THEN 'no_frames'
        ELSE 'not_configured'
    END AS reason,
    count(seq) AS rejected_frames
FROM rb_positions AS p
LEFT JOIN routed_frames AS f ON f.position_id = id AND problem IS NULL AND NOT is_carrier
GROUP BY id, plc, p.tag, process_area
HAVING count(*) FILTER (outcome = 'accepted') = 0
