-- uses: dim_vehicle_profile
SELECT vehicle_id, tracking_type_name, COLUMNS('_rw_station$|_pass_count$')
FROM dim_vehicle_profile
WHERE NOT has_defect_record AND current_position_id IS NULL
