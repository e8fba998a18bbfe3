SELECT *,
    CASE
        WHEN project_vehicle_no NOT IN (SELECT project_vehicle_no FROM landed_orders)
            THEN 'inserted'
        WHEN project_vehicle_no IN (
            SELECT project_vehicle_no FROM (FROM project_orders INTERSECT FROM landed_orders)
        ) THEN 'unchanged'
        ELSE 'changed'
    END AS change_kind
FROM project_orders
UNION ALL BY NAME
SELECT project_vehicle_no, 'deleted' AS change_kind
FROM landed_orders ANTI JOIN project_orders USING (project_vehicle_no)
