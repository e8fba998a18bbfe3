-- uses: inspected_bodies
SELECT defect_type_name, station,
    ['right_side', 'left_side', 'roof', 'bonnet', 'tailgate'][station] AS body_zone,
    count(defect) AS defect_count,
    count(defect) / nullif(sum(count(defect)) OVER (PARTITION BY defect_type_name), 0)
        AS defect_share
FROM (SELECT history_id, defect_type_name, unnest([1, 2, 3, 4, 5]) AS station FROM inspected_bodies)
LEFT JOIN real_defects USING (history_id, station)
GROUP BY defect_type_name, station
