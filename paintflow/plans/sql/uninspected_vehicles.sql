-- uses: fct_vehicle_defect_enriched
SELECT vehicle_id, body_type, first_seen_at, last_seen_at
FROM fct_vehicle_defect_enriched
WHERE history_id IS NULL
