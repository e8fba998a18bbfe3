SELECT * FROM landed_orders ANTI JOIN project_orders USING (project_vehicle_no)
UNION ALL
SELECT s.* REPLACE (if(t.project_vehicle_no IS NULL, s.created_at, t.created_at) AS created_at)
FROM project_orders AS s LEFT JOIN landed_orders AS t ON s.project_vehicle_no = t.project_vehicle_no
