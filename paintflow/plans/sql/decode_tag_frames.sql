-- uses: routed_frames
SELECT seq, position_id, if(is_carrier, 'carrier', 'body') AS event_kind, value_text,
    if(is_carrier, NULL, value_text[1:14]) AS vehicle_id, received_at,
    coalesce(
        CASE WHEN is_carrier
            AND regexp_full_match(ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{1,6}Z')
            THEN TRY_CAST(ts AS TIMESTAMPTZ)
        END,
        received_at
    ) AS event_at
FROM routed_frames
WHERE outcome = 'accepted'
