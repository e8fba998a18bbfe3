-- uses: first_inspections
SELECT rw_station_id, count(*) AS body_count, avg(dwell) AS mean_dwell_seconds,
    avg(defects) AS mean_defects,
    if(count(DISTINCT dwell) > 1 AND count(DISTINCT defects) > 1, corr(dwell, defects), NULL)
        AS correlation
FROM (
    SELECT vehicle_id, rw_station_id, defects,
        sum(epoch_us(left_at) - epoch_us(date_evt)) / 1e6 AS dwell
    FROM (
        SELECT *, lead(date_evt) OVER (PARTITION BY vehicle_id ORDER BY date_evt, id) AS left_at
        FROM body_passes
    )
    JOIN first_inspections USING (vehicle_id)
    WHERE left_at <= inspected_at AND rw_station_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY rw_station_id
