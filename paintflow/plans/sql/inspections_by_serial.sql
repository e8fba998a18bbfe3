-- uses: refresh_defect_summary
SELECT serial_number AS vehicle_id, history_id, model AS defect_model,
    type_name AS defect_type_name, black_roof AS defect_black_roof,
    color_code AS defect_color_code, date_time AS detect_time, tunnel, cycle_no,
    COLUMNS('_defect_count$')
FROM refresh_defect_summary
