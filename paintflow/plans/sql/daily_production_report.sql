-- uses: rebuild_body_registry, body_passes
WITH bodies AS (
    SELECT r.body_type, min(date_evt) AS started_at,
        min(date_evt) FILTER (rw_station_id = 'EX900') AS finished_at,
        (SELECT bool_or(repaired) FROM inspections WHERE serial_number = vehicle_id) AS was_repaired
    FROM rebuild_body_registry AS r JOIN body_passes USING (vehicle_id)
    GROUP BY vehicle_id, r.body_type
), days AS (
    SELECT unnest(generate_series(min(date_evt)::DATE, max(date_evt)::DATE, INTERVAL 1 DAY))::DATE
        AS plant_day
    FROM body_passes
)
SELECT body_type, plant_day,
    count(*) FILTER (started_at::DATE = plant_day) AS started_count,
    count(*) FILTER (finished_at::DATE = plant_day) AS finished_count,
    count(*) FILTER (finished_at IS NULL OR finished_at::DATE > plant_day) AS in_shop_count,
    median(epoch(finished_at - started_at)) FILTER (finished_at::DATE = plant_day)
        AS median_lead_seconds,
    count(was_repaired) FILTER (finished_at::DATE = plant_day) AS judged_count,
    count(*) FILTER (finished_at::DATE = plant_day AND NOT was_repaired) AS first_pass_count,
    first_pass_count / nullif(judged_count, 0) AS first_pass_yield
FROM bodies JOIN days ON started_at::DATE <= plant_day
GROUP BY body_type, plant_day
