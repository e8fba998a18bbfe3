SELECT 'area' AS kind, area_name AS code, NULL::VARCHAR AS code_name, description, sort_order,
    created_at, updated_at
FROM process_areas
UNION ALL
SELECT kind, code, code_name, description, sort_order, created_at, updated_at
FROM code_dictionary
WHERE kind = 'carrier'
