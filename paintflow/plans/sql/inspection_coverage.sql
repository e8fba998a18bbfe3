-- uses: fct_vehicle_defect_enriched
SELECT has_defect_record, count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicle_count
FROM fct_vehicle_defect_enriched
GROUP BY ALL
