-- uses: fct_vehicle_defect_enriched
SELECT *, timezone('Asia/Shanghai', detect_time) AS inspected_at
FROM fct_vehicle_defect_enriched
WHERE has_defect_record
