-- uses: dim_vehicle_profile
SELECT vehicle_id, current_position_id, current_process_area, current_full_rb_code,
    current_position_updated_at, count(history_id) AS inspection_count,
    ifnull(sum(fact.total_defect_count), 0)::BIGINT AS total_defect_count,
    if(sum(fact.total_defect_count) > 0, '不合格', '合格') AS quality_status
FROM dim_vehicle_profile LEFT JOIN fct_vehicle_defect_detection AS fact USING (vehicle_id)
GROUP BY ALL
