-- uses: decode_tag_frames
SELECT p.* REPLACE (
    coalesce(carrier, p.carrier_id) AS carrier_id,
    coalesce(body[1:14], p.vehicle_id) AS vehicle_id,
    coalesce(body[15:19], p.body_type) AS body_type,
    coalesce(body[20:23], p.color_code) AS color_code,
    coalesce(body[24:26], p.platform_code) AS platform_code,
    coalesce(body[27], p.black_roof_flag) AS black_roof_flag,
    coalesce(body[28], p.rework_flag) AS rework_flag,
    coalesce(body[29], p.reserved_1) AS reserved_1,
    coalesce(body[30], p.reserved_2) AS reserved_2,
    coalesce(body, p.raw_data) AS raw_data,
    coalesce(stamp, p.vehicle_updated_at) AS vehicle_updated_at
)
FROM rb_positions AS p
LEFT JOIN (
    SELECT position_id, arg_max(event_at, seq) AS stamp,
        arg_max(value_text, seq) FILTER (event_kind = 'body') AS body,
        arg_max(value_text, seq) FILTER (event_kind = 'carrier') AS carrier
    FROM decode_tag_frames
    GROUP BY position_id
) ON position_id = p.id
