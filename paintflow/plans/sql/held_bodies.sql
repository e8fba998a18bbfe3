-- uses: rebuild_body_registry, fct_vehicle_position_current
WITH checkpoints AS (
    SELECT vehicle_id, date_evt, id,
        epoch_us(TIMESTAMP '2026-05-31 12:00:00') - epoch_us(date_evt) AS waited
    FROM body_passes
    WHERE rw_station_id IN ('1J440RB', 'K3IS140', 'K2IS075', 'K1IS135')
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY date_evt DESC, id DESC) = 1
)
SELECT vehicle_id, retention_checkpoint_station, retention_checkpoint_pass_at,
    waited // 3600000000 AS hours_held, last_rw_station,
    process_area AS current_process_area, full_rb_code AS current_full_rb_code
FROM checkpoints AS c
JOIN rebuild_body_registry USING (vehicle_id)
LEFT JOIN fct_vehicle_position_current USING (vehicle_id)
WHERE waited > 86400000000 AND NOT EXISTS (
    SELECT 1 FROM body_passes AS p
    WHERE p.vehicle_id = c.vehicle_id AND p.rw_station_id = 'EX900'
        AND (p.date_evt, p.id) > (c.date_evt, c.id)
)
