-- uses: mart_position_current_overview
SELECT * EXCLUDE (
    entity_type, entity_type_name, vehicle_status_code, vehicle_status_name, tag, is_black_roof,
    is_rework
)
FROM mart_position_current_overview
WHERE abnormal_type IS NOT NULL
