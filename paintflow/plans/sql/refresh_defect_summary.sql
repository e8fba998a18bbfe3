-- uses: real_defects
SELECT history_id, model, type_name, black_roof, serial_number,
    timezone('Asia/Shanghai', i.date_time) AS date_time, color_code, tunnel, cycle_no,
    count(*) FILTER (station = 1) AS station_1_defect_count,
    count(*) FILTER (station = 2) AS station_2_defect_count,
    count(*) FILTER (station = 3) AS station_3_defect_count,
    count(*) FILTER (station = 4) AS station_4_defect_count,
    count(*) FILTER (station = 5) AS station_5_defect_count,
    count(station) AS total_defect_count
FROM inspections AS i LEFT JOIN model_map USING (model) LEFT JOIN real_defects USING (history_id)
GROUP BY ALL
