-- uses: placed_body_events
SELECT history_id, i.vehicle_id, detect_time, rw_station_id,
    timezone('Asia/Shanghai', date_evt) AS passed_at,
    position_id, process_area, received_at AS positioned_at
FROM (
    SELECT *, nullif(trim(serial_number, ' '), '') AS vehicle_id,
        timezone('Asia/Shanghai', date_time) AS detect_time
    FROM inspections
) AS i
ASOF LEFT JOIN (
    SELECT * FROM station_passes QUALIFY id = max(id) OVER (PARTITION BY body_id, date_evt)
) ON i.vehicle_id = body_id AND date_time >= date_evt
ASOF LEFT JOIN (
    SELECT * FROM placed_body_events
    QUALIFY seq = max(seq) OVER (PARTITION BY vehicle_id, received_at)
) AS e ON i.vehicle_id = e.vehicle_id AND detect_time >= received_at
