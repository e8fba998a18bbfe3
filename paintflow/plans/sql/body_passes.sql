SELECT * RENAME (body_id AS vehicle_id) FROM station_passes WHERE starts_with(body_id, '78')
