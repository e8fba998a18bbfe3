-- uses: fct_vehicle_defect_detection
SELECT history_id, vehicle_id, count(id) AS pass_count,
    count(DISTINCT rw_station_id) AS station_count,
    count(*) FILTER (rw_station_status <> 0) AS fault_count,
    max(epoch_us(inspected_at) - epoch_us(date_evt)) / 1e6 AS seconds_since_first,
    min(epoch_us(inspected_at) - epoch_us(date_evt)) / 1e6 AS seconds_since_last,
    total_defect_count
FROM (
    SELECT *, timezone('Asia/Shanghai', detect_time) AS inspected_at
    FROM fct_vehicle_defect_detection
)
LEFT JOIN station_passes ON body_id = vehicle_id
    AND date_evt > inspected_at - INTERVAL 24 HOUR AND date_evt <= inspected_at
GROUP BY ALL
