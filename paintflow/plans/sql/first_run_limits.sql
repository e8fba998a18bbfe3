SELECT (SELECT max(id) FROM station_passes WHERE etl_modify_date < '2026-05-01') AS last_pass,
    (SELECT max(history_id) FROM inspections WHERE date_time < '2026-05-01') AS last_inspection
