-- uses: vehicle_area_paths
SELECT process_area, count(*) AS visit_count, count(DISTINCT vehicle_id) AS vehicle_count,
    avg(seconds) AS mean_seconds, median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM (
    SELECT *, greatest(epoch_us(left_at) - epoch_us(entered_at), 0) / 1e6 AS seconds
    FROM vehicle_area_paths
    WHERE left_at IS NOT NULL
)
GROUP BY process_area
