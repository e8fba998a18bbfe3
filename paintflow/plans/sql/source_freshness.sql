SELECT 'ods.rb_position_data.max_vehicle_updated_at' AS source_name,
    ifnull(timezone('Asia/Shanghai', max(vehicle_updated_at)) || '+08', '') AS watermark_value
FROM rb_positions
UNION ALL
SELECT 'ods.history_station_defect_summary.max_date_time', ifnull(max(date_time) || '+08', '')
FROM inspections
UNION ALL
SELECT 'ods.history_station_defect_summary.max_history_id', concat(max(history_id))
FROM inspections
