-- uses: located_passes
SELECT vehicle_id, sum(visits)::BIGINT AS visit_count, count(*) AS station_count,
    visit_count - station_count AS return_count,
    first(rw_station_id ORDER BY visits DESC, rw_station_id) AS top_station,
    max(visits) AS top_station_visits
FROM (
    SELECT vehicle_id, rw_station_id, count(*) AS visits
    FROM (
        SELECT * FROM located_passes
        QUALIFY rw_station_id IS DISTINCT FROM
            lag(rw_station_id) OVER (PARTITION BY vehicle_id ORDER BY date_evt, id)
    )
    GROUP BY ALL
)
GROUP BY vehicle_id
HAVING max(visits) > 1
