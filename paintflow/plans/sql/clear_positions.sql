WITH marked AS (
    SELECT *, (vehicle_updated_at < TIMESTAMPTZ '2026-05-01 00:00:00+08') IS TRUE AS was_cleared
    FROM rb_positions
)
SELECT * FROM marked WHERE NOT was_cleared
UNION ALL BY NAME
SELECT id, plc, tag, rb_index, remark, process_area, carrier_id, carrier_type, position_created_at,
    was_cleared
FROM marked
WHERE was_cleared
