-- uses: fct_vehicle_defect_detection
SELECT vehicle_id, history_id, model, type_name, black_roof, color_code, detect_time
FROM fct_vehicle_defect_detection
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY (detect_time, history_id) DESC) = 1
