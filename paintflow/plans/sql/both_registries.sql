-- uses: rebuild_body_registry, incremental_registry
-- A registry without rows is kept as one row of nulls.
SELECT *
FROM (VALUES ('full'), ('incremental')) AS kinds(registry_kind)
LEFT JOIN (
    SELECT 'full' AS registry_kind, * FROM rebuild_body_registry
    UNION ALL
    SELECT 'incremental', * FROM incremental_registry
) USING (registry_kind)
