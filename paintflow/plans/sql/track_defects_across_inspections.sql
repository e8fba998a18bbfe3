-- uses: real_defects
WITH pairs AS (
    SELECT history_id, trim(serial_number, ' ') AS vehicle_id,
        lag(history_id) OVER (PARTITION BY vehicle_id ORDER BY date_time, history_id)
            AS previous_history_id
    FROM inspections LEFT JOIN model_map USING (model)
    WHERE starts_with(vehicle_id, '78') AND contains(black_roof, '黑') IS NOT TRUE
    QUALIFY previous_history_id IS NOT NULL
), points AS (
    SELECT p.history_id, d.history_id = p.history_id AS is_later, station,
        x_layout::HUGEINT AS x, y_layout::HUGEINT AS y
    FROM pairs AS p JOIN real_defects AS d ON d.history_id IN (p.history_id, previous_history_id)
), judged AS (
    SELECT history_id, is_later, EXISTS (
        FROM points AS b
        WHERE b.history_id = a.history_id AND b.station = a.station AND b.is_later <> a.is_later
            AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 625
    ) AS is_matched
    FROM points AS a
)
SELECT history_id, vehicle_id, previous_history_id,
    count(*) FILTER (NOT is_later) AS defects_before,
    count(*) FILTER (is_later) AS defects_after,
    count(*) FILTER (NOT is_later AND NOT is_matched) AS removed_count,
    count(*) FILTER (is_later AND is_matched) AS persisting_count,
    count(*) FILTER (is_later AND NOT is_matched) AS new_count
FROM pairs LEFT JOIN judged USING (history_id)
GROUP BY ALL
