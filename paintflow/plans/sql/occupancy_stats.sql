SELECT plc, count(*) AS total_positions, count(vehicle_id) AS occupied_positions,
    count(*) - count(vehicle_id) AS empty_positions
FROM rb_positions
GROUP BY ROLLUP (plc)
