-- uses: inspected_bodies
SELECT body_type,
    row_number() OVER (PARTITION BY body_type ORDER BY (detect_time, history_id) DESC)::INT
        AS rank_no,
    history_id, vehicle_id, detect_time, total_defect_count, COLUMNS('station_[12]_')
FROM inspected_bodies
WHERE body_type IS NOT NULL
QUALIFY rank_no <= 10
