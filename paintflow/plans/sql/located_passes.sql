-- uses: body_passes
SELECT * FROM body_passes WHERE rw_station_id <> ''
