-- uses: both_registries
WITH cells AS (
    SELECT *
    FROM (
        SELECT COLUMNS(lambda name: name NOT LIKE '%_at')::VARCHAR,
            timezone('Asia/Shanghai', COLUMNS('.*_at$'))::VARCHAR AS '\0'
        FROM both_registries
    )
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (registry_kind, vehicle_id))))
)
SELECT vehicle_id, column_name,
    any_value(text) FILTER (registry_kind = 'incremental') AS kept_value,
    any_value(text) FILTER (registry_kind = 'full') AS rebuilt_value
FROM cells
GROUP BY ALL
HAVING kept_value IS DISTINCT FROM rebuilt_value
