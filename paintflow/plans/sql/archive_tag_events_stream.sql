-- uses: parsed_frames
SELECT seq, tag, coalesce(value_text, '') AS value_text,
    coalesce(
        CASE
            WHEN contains(ts, 'T') THEN try_strptime(
                replace(replace(ts, '+08:00', ''), '-08:00', ''),
                ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']
            )
            ELSE try_strptime(ts, '%Y-%m-%d %H:%M:%S')
        END,
        timezone('Asia/Shanghai', received_at)
    ) AS event_time
FROM parsed_frames
WHERE problem IS NULL AND value_type IS DISTINCT FROM 'NULL'
