-- uses: inspected_bodies
SELECT row_number() OVER (ORDER BY total_defect_count DESC, history_id)::INT AS rank_no,
    history_id, vehicle_id, defect_type_name, tunnel, detect_time, total_defect_count
FROM inspected_bodies
WHERE total_defect_count > 20
QUALIFY rank_no <= 100
