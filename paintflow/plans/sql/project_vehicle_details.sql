-- uses: dim_vehicle_profile
SELECT vehicle_id, project_vehicle_no, project_stage, block_no, code_6bit, current_process_area,
    carbody_last_seen_at
FROM dim_vehicle_profile JOIN project_orders USING (project_vehicle_no)
