-- uses: body_passes, first_run_limits, order_of_pin
-- Registry rows from all passes, from those of a first run ('early') and from the rest ('late').
WITH scoped AS (
    SELECT *, timezone('Asia/Shanghai', date_evt) AS seen_at,
        rw_station_id IN ('1J440RB', 'K3IS140', 'K2IS075', 'K1IS135') AS at_checkpoint,
        unnest(['all', if(id <= (SELECT last_pass FROM first_run_limits), 'early', 'late')])
            AS scope
    FROM body_passes
), condensed AS (
    SELECT scope, vehicle_id, count(*) AS passes,
        first(s ORDER BY date_evt, id) AS head,
        last(s ORDER BY date_evt, id) AS tail,
        last(s ORDER BY date_evt, id) FILTER (at_checkpoint) AS gate,
        last(mds_data ORDER BY date_evt, id) FILTER (length(mds_data) >= 140) AS telegram
    FROM scoped AS s
    GROUP BY scope, vehicle_id
)
SELECT scope, vehicle_id, head.seen_at AS first_seen_at, tail.seen_at AS last_seen_at,
    head.rw_station_id AS first_rw_station, tail.rw_station_id AS last_rw_station,
    head.body_type AS first_body_type, tail.body_type AS last_body_type,
    passes AS station_pass_count, telegram[45:49] AS body_type, telegram[51:53] AS platform_code,
    telegram[59:62] AS color_code, telegram[137] AS black_roof_flag, telegram[139] AS rework_flag,
    telegram[138] AS reserved_1, telegram[140] AS reserved_2,
    gate.rw_station_id AS retention_checkpoint_station,
    gate.seen_at AS retention_checkpoint_pass_at, project_vehicle_no
FROM condensed LEFT JOIN order_of_pin ON composite_pin_no = vehicle_id[1:13]
