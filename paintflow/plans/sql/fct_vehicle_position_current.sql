-- uses: fct_position_current_all
SELECT * EXCLUDE (entity_type, abnormal_type)
FROM fct_position_current_all
WHERE abnormal_type IS NULL
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id
    ORDER BY vehicle_updated_at DESC NULLS LAST, position_created_at DESC NULLS FIRST,
        position_id DESC
) = 1
