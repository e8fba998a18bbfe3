SELECT * FROM project_orders
WHERE composite_pin_no <> ''
QUALIFY row_number() OVER (PARTITION BY composite_pin_no ORDER BY project_vehicle_no) = 1
