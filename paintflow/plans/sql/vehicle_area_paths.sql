-- uses: placed_body_events
SELECT vehicle_id, min(seq) AS first_seq, process_area, arg_min(received_at, seq) AS entered_at,
    lead(entered_at) OVER (PARTITION BY vehicle_id ORDER BY first_seq) AS left_at,
    count(*) AS event_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY seq)
        - row_number() OVER (PARTITION BY vehicle_id, process_area ORDER BY seq) AS visit
    FROM placed_body_events
    WHERE starts_with(vehicle_id, '78')
)
GROUP BY vehicle_id, process_area, visit
