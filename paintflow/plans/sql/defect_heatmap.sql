-- uses: real_defects
SELECT tunnel, station, floor(x_layout / 100)::INT AS cell_x, floor(y_layout / 100)::INT AS cell_y,
    count(*) AS defect_count, count(DISTINCT history_id) AS inspection_count,
    count(DISTINCT history_id) / any_value(in_tunnel) AS hit_rate
FROM real_defects
JOIN (SELECT *, count(*) OVER (PARTITION BY tunnel) AS in_tunnel FROM inspections)
    USING (history_id)
GROUP BY ALL
