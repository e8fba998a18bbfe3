-- uses: decode_tag_frames, order_of_pin
SELECT snapshot_at, process_area, count(*) AS position_count,
    count(entity) AS carrier_count,
    count(*) FILTER (entity = 'project') AS project_count,
    count(*) FILTER (entity = 'product') AS product_count,
    count(*) FILTER (entity = 'abnormal') AS abnormal_count,
    count(entity) / count(*) AS occupancy
FROM (
    SELECT snapshot_at, process_area,
        CASE
            WHEN coalesce(trim(carrier, ' '), '') IN ('', '0') THEN NULL
            WHEN trim(project_vehicle_no, ' ') <> '' THEN 'project'
            WHEN starts_with(vehicle, '782026') THEN 'product'
            ELSE 'abnormal'
        END AS entity
    FROM (
        SELECT snapshot_at, process_area,
            trim(coalesce(arg_max(e.vehicle_id, seq), p.vehicle_id), ' ') AS vehicle,
            coalesce(arg_max(value_text, seq) FILTER (event_kind = 'carrier'), carrier_id) AS carrier
        FROM generate_series(
            TIMESTAMPTZ '2026-05-06 12:00:00+08', TIMESTAMPTZ '2026-05-31 12:00:00+08', INTERVAL 1 HOUR
        ) AS hours(snapshot_at)
        CROSS JOIN rb_positions AS p
        LEFT JOIN decode_tag_frames AS e ON position_id = id AND received_at <= snapshot_at
        GROUP BY snapshot_at, id, process_area, p.vehicle_id, carrier_id
    )
    LEFT JOIN order_of_pin ON composite_pin_no = vehicle[1:13]
)
GROUP BY snapshot_at, process_area
