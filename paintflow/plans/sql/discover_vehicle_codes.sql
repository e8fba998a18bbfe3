-- uses: decode_tag_frames
SELECT kind, code, code_name, is_defined, first_seen, false AS is_new
FROM code_dictionary
WHERE kind IN ('body', 'color', 'platform')
UNION ALL
SELECT kind, code, label || code, false, arg_min(received_at, seq), true
FROM (
    SELECT kind, value_text[low:high] AS code, label, received_at, seq
    FROM decode_tag_frames JOIN (
        VALUES ('body', 15, 19, '未定义车型-'), ('color', 20, 23, '未定义颜色-'),
            ('platform', 24, 26, '未定义平台-')
    ) AS fields(kind, low, high, label) ON event_kind = 'body'
) ANTI JOIN code_dictionary USING (kind, code)
GROUP BY kind, code, label
