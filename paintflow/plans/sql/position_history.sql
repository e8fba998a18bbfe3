-- uses: placed_body_events
SELECT position_id, min(seq) AS first_seq, vehicle_id, arg_min(received_at, seq) AS valid_from,
    lead(valid_from) OVER (PARTITION BY position_id ORDER BY first_seq) AS valid_to,
    count(*) AS event_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY position_id ORDER BY seq)
        - row_number() OVER (PARTITION BY position_id, vehicle_id ORDER BY seq) AS stay
    FROM placed_body_events
)
GROUP BY position_id, vehicle_id, stay
