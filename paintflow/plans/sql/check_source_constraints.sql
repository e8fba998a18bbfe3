WITH verdicts AS (
    SELECT 'pass_key' AS rule_name, id IS NULL OR count(*) OVER (PARTITION BY id) > 1 AS broken
    FROM station_passes
    UNION ALL
    SELECT 'pass_length', len(body_id) > 14 OR len(body_type) > 12 OR len(rw_station_id) > 64
    FROM station_passes
    UNION ALL
    SELECT 'inspection_key', history_id IS NULL OR model IS NULL OR date_time IS NULL
        OR count(*) OVER (PARTITION BY history_id) > 1
    FROM inspections
    UNION ALL
    SELECT 'inspection_length', len(serial_number) > 255 OR len(color_code) > 255 FROM inspections
    UNION ALL
    SELECT 'position_key', id IS NULL OR (tag || plc || rb_index) IS NULL
        OR count(*) OVER (PARTITION BY id) > 1 OR count(*) OVER (PARTITION BY tag) > 1
    FROM rb_positions
    UNION ALL
    SELECT 'position_length', greatest(len(plc), len(rb_index), len(carrier_type)) > 20
        OR len(tag) > 200 OR len(remark) > 100 OR greatest(len(process_area), len(carrier_id)) > 50
        OR len(vehicle_id) > 14
    FROM rb_positions
    UNION ALL
    SELECT 'order_key',
        project_vehicle_no IS NULL OR count(*) OVER (PARTITION BY project_vehicle_no) > 1
    FROM project_orders
    UNION ALL
    SELECT 'order_pin', composite_pin_no <> '' AND count(*) OVER (PARTITION BY composite_pin_no) > 1
    FROM project_orders
)
SELECT rule_name, count(verdicts.rule_name) AS checked_rows,
    count(*) FILTER (broken) AS violating_rows
FROM unnest([
    'pass_key', 'pass_length', 'inspection_key', 'inspection_length', 'position_key',
    'position_length', 'order_key', 'order_pin'
]) AS rules(rule_name)
LEFT JOIN verdicts USING (rule_name)
GROUP BY rule_name
