-- uses: inspected_bodies
SELECT defect_type_name, inspected_at::DATE AS plant_day, count(*) AS inspection_count,
    sum(total_defect_count)::BIGINT AS total_defects, avg(total_defect_count) AS mean_defects
FROM inspected_bodies
WHERE year(inspected_at) = 2026
GROUP BY defect_type_name, ROLLUP (plant_day)
