-- uses: refresh_defect_summary, body_passes
WITH inspected AS (
    SELECT type_name, contains(black_roof, '黑') IS TRUE AS is_black_roof,
        timezone('Asia/Shanghai', date_time)::DATE AS plant_day, total_defect_count AS defects
    FROM refresh_defect_summary
    WHERE serial_number IN (SELECT vehicle_id FROM body_passes)
), compared AS (
    SELECT d.*, if(d.plant_day - i.plant_day < 7, defects, NULL) AS week,
        if(d.plant_day - i.plant_day >= 7, defects, NULL) AS base
    FROM (SELECT DISTINCT type_name, is_black_roof, plant_day FROM inspected) AS d
    JOIN inspected AS i ON i.type_name IS NOT DISTINCT FROM d.type_name
        AND i.is_black_roof = d.is_black_roof AND d.plant_day - i.plant_day BETWEEN 0 AND 34
)
SELECT type_name, is_black_roof, plant_day, count(week) AS week_count, count(base) AS base_count,
    avg(week) AS week_mean, avg(base) AS base_mean,
    (week_mean - base_mean)
        / nullif(sqrt(var_samp(week) / week_count + var_samp(base) / base_count), 0) AS score,
    CASE WHEN round(score, 6) > 2 THEN 'rising' WHEN round(score, 6) < -2 THEN 'falling' END
        AS alert
FROM compared
GROUP BY type_name, is_black_roof, plant_day
