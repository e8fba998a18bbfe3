-- uses: body_passes
WITH telegrams AS (SELECT * FROM body_passes WHERE length(mds_data) >= 140),
colours AS (
    SELECT vehicle_id, mds_data[59:62] FROM telegrams
    UNION
    SELECT serial_number, color_code FROM inspections WHERE color_code <> ''
)
SELECT *
FROM (
    SELECT vehicle_id,
        (SELECT count(DISTINCT mds_data[45:49]) FROM telegrams WHERE vehicle_id = b.vehicle_id)
            AS body_type_count,
        (SELECT count(*) FROM colours WHERE vehicle_id = b.vehicle_id) AS color_count
    FROM (SELECT vehicle_id FROM body_passes INTERSECT SELECT serial_number FROM inspections) AS b
)
WHERE body_type_count > 1 OR color_count > 1
