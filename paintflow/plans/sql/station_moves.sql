-- uses: located_passes
SELECT vehicle_id, rw_station_id AS from_station, lead(rw_station_id) OVER way AS to_station,
    (epoch_us(lead(date_evt) OVER way) - epoch_us(date_evt)) / 1e6 AS seconds
FROM located_passes
WINDOW way AS (PARTITION BY vehicle_id ORDER BY date_evt, id)
