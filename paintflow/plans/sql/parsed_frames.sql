SELECT seq, received_at, j ->> 'tag' AS tag, j ->> 'ts' AS ts,
    j ->> 'value' AS value_text, json_type(j, '$.value') AS value_type,
    '.' || regexp_replace(tag, '^[^.]*\.', '') AS address,
    CASE
        WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
        WHEN (j ->> 'type') IS DISTINCT FROM 'dataChange' THEN 'other_type'
        WHEN json_type(j, '$.tag') IS DISTINCT FROM 'VARCHAR' OR tag = '' THEN 'no_tag'
    END AS problem
FROM (SELECT *, TRY_CAST(message AS JSON) AS j FROM tag_frames)
