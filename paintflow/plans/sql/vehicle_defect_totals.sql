-- uses: inspected_bodies
SELECT vehicle_id, count(*) AS detection_count, sum(total_defect_count)::BIGINT AS total_defects,
    count(*) > 1 AS is_repeat
FROM inspected_bodies
GROUP BY ALL
