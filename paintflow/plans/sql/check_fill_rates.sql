-- uses: both_registries
SELECT *, (least(body_type_pct, platform_pct, color_pct) > 90) IS TRUE AS passed
FROM (
    SELECT registry_kind, row_count,
        (((2000 * COLUMNS('.*_pct') + row_count) // (2 * nullif(row_count, 0))) * 0.1)
            ::DECIMAL(4, 1)
    FROM (
        SELECT registry_kind, count(vehicle_id) AS row_count, count(body_type) AS body_type_pct,
            count(platform_code) AS platform_pct, count(color_code) AS color_pct
        FROM both_registries
        GROUP BY registry_kind
    )
)
