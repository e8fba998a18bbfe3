-- uses: both_registries
SELECT *, first_after_last + wrong_prefix + repeated_ids = 0 AS passed
FROM (
    SELECT registry_kind, count(vehicle_id) AS row_count,
        count(*) FILTER (first_seen_at > last_seen_at) AS first_after_last,
        count(*) FILTER (NOT starts_with(vehicle_id, '78')) AS wrong_prefix,
        count(DISTINCT vehicle_id) FILTER (copies > 1) AS repeated_ids
    FROM (
        SELECT *, count(*) OVER (PARTITION BY registry_kind, vehicle_id) AS copies
        FROM both_registries
    )
    GROUP BY registry_kind
)
