WITH runs AS (
    SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds,
        row_number() OVER newest_first AS age,
        count(*) FILTER (status <> 'failed') OVER newest_first AS streak_no
    FROM refresh_log
    WHERE status IN ('success', 'noop', 'skipped', 'failed')
    WINDOW newest_first AS (PARTITION BY job_name ORDER BY id DESC)
)
SELECT job_name, count(*) AS run_count, count(*) FILTER (status = 'failed') AS failed_count,
    last(finished_at ORDER BY id) FILTER (status = 'success') AS last_success_at,
    last(watermark_after ORDER BY id) FILTER (status = 'success') AS last_success_watermark,
    max(streak) AS longest_failure_streak,
    count(*) FILTER (streak_no = 0) AS current_failure_streak,
    avg(seconds) AS mean_seconds, max(seconds) AS max_seconds,
    avg((status = 'skipped')::INT) FILTER (age <= 100) AS recent_skipped_share
FROM (
    SELECT *, count(*) FILTER (status = 'failed') OVER (PARTITION BY job_name, streak_no) AS streak
    FROM runs
)
GROUP BY job_name
