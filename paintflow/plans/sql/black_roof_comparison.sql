-- uses: inspected_bodies
SELECT defect_type_name, contains(defect_black_roof, '黑') IS TRUE AS is_black_roof,
    count(*) AS inspection_count, sum(total_defect_count)::BIGINT AS total_defects,
    avg(total_defect_count) AS mean_defects, sum(station_3_defect_count)::BIGINT AS roof_defects,
    avg(station_3_defect_count) AS mean_roof_defects
FROM inspected_bodies
GROUP BY ALL
