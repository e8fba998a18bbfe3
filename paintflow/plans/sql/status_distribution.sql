-- uses: mart_position_current_overview
SELECT entity_type, vehicle_status_code, count(*) AS position_count
FROM mart_position_current_overview
GROUP BY ALL
