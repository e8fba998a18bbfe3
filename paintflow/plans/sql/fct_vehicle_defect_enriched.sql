-- uses: rebuild_body_registry, inspections_by_serial
SELECT *, history_id IS NOT NULL AS has_defect_record
FROM rebuild_body_registry LEFT JOIN inspections_by_serial USING (vehicle_id)
