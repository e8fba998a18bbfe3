-- uses: dim_vehicle_profile, fct_vehicle_defect_enriched
SELECT current_process_area, count(DISTINCT vehicle_id) AS vehicle_count,
    count(fact.vehicle_id) AS mart_row_count, count(history_id) AS inspection_count,
    ifnull(sum(total_defect_count), 0)::BIGINT AS total_defects
FROM dim_vehicle_profile LEFT JOIN fct_vehicle_defect_enriched AS fact USING (vehicle_id)
GROUP BY ALL
