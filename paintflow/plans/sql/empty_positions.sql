SELECT id, plc, tag, rb_index, remark, process_area, carrier_id, carrier_type, position_created_at,
    vehicle_updated_at
FROM rb_positions
WHERE vehicle_id IS NULL
