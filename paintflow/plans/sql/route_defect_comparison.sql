-- uses: first_inspections, located_passes
SELECT ifnull(stations, '') AS route, count(*) AS body_count,
    sum(defects)::BIGINT AS total_defects, avg(defects) AS mean_defects
FROM first_inspections
LEFT JOIN (
    SELECT vehicle_id,
        array_to_string(list(rw_station_id ORDER BY date_evt, id)[-5:], '>') AS stations
    FROM (
        SELECT * FROM located_passes JOIN first_inspections USING (vehicle_id)
        WHERE date_evt <= inspected_at
        QUALIFY rw_station_id IS DISTINCT FROM
            lag(rw_station_id) OVER (PARTITION BY vehicle_id ORDER BY date_evt, id)
    )
    GROUP BY vehicle_id
) USING (vehicle_id)
GROUP BY route
