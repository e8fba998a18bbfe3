-- uses: station_moves
WITH RECURSIVE outlook(step, station, moves, remaining, chance) AS (
    SELECT 0, from_station, count(to_station), 0::DOUBLE, (from_station = 'EX900')::DOUBLE
    FROM station_moves
    GROUP BY from_station
    UNION ALL
    SELECT here.step + 1, here.station, here.moves,
        ifnull(avg(seconds + ahead.remaining), here.remaining),
        ifnull(avg(ahead.chance), here.chance)
    FROM outlook AS here
    LEFT JOIN (FROM station_moves WHERE from_station <> 'EX900') ON from_station = here.station
    LEFT JOIN outlook AS ahead ON ahead.station = to_station
    WHERE here.step < 50
    GROUP BY here.step, here.station, here.moves, here.remaining, here.chance
)
SELECT station AS rw_station_id, moves AS move_count, remaining AS remaining_seconds,
    chance AS exit_probability
FROM outlook
WHERE step = 50
