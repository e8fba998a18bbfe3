SELECT row_number() OVER (ORDER BY vehicle_updated_at DESC NULLS FIRST, id) AS list_no, *
FROM rb_positions
WHERE vehicle_id IS NOT NULL
