-- uses: real_defects
-- Every point passes the lowest point that it has heard of on to its neighbours, until none learns
-- of a lower one.
WITH RECURSIVE points AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY history_id, station, x, y) AS point
    FROM (
        SELECT history_id, station, x_layout AS x, y_layout AS y, count(*) AS copies
        FROM real_defects
        GROUP BY ALL
    )
), neighbours AS MATERIALIZED (
    SELECT a.point, b.point AS neighbour
    FROM points AS a JOIN points AS b USING (history_id, station)
    WHERE (a.x::DOUBLE - b.x) ^ 2 + (a.y::DOUBLE - b.y) ^ 2 <= 625
), heard(point, lowest) AS (
    SELECT point, point FROM neighbours GROUP BY point HAVING min(neighbour) = point
    UNION
    SELECT neighbour, lowest FROM heard JOIN neighbours USING (point) WHERE lowest < neighbour
)
SELECT history_id, station, arg_min(x, point) AS anchor_x, arg_min(y, point) AS anchor_y,
    sum(copies)::BIGINT AS defect_count, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
FROM points JOIN (SELECT point, min(lowest) AS anchor FROM heard GROUP BY point) USING (point)
GROUP BY history_id, station, anchor
