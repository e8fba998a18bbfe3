-- uses: inspected_bodies
SELECT defect_type_name, tunnel, cycle_no, count(*) AS inspection_count,
    sum(total_defect_count)::BIGINT AS total_defects, avg(total_defect_count) AS mean_defects
FROM inspected_bodies
GROUP BY ALL
