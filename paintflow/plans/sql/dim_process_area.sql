SELECT area_name AS process_area_name, id AS source_area_id, * EXCLUDE (id, area_name),
    TIMESTAMPTZ '2026-05-31 12:00:00+08' AS etl_loaded_at
FROM process_areas
