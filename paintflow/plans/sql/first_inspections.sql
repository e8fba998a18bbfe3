-- uses: inspected_bodies
SELECT vehicle_id, inspected_at, total_defect_count AS defects
FROM inspected_bodies
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY inspected_at, history_id) = 1
