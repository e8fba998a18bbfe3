-- uses: inspected_bodies
SELECT date_trunc('month', inspected_at)::DATE AS plant_month, body_type,
    (((200 * sum(total_defect_count)::BIGINT + count(*)) // (2 * count(*))) * 0.01)::DECIMAL(10, 2)
        AS avg_defects,
    count(*) AS detection_count
FROM inspected_bodies
GROUP BY ALL
