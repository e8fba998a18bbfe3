WITH ranked AS (
    SELECT history_id, timezone('Asia/Shanghai', date_time) AS moment,
        row_number() OVER (ORDER BY history_id DESC) AS place
    FROM inspections
)
SELECT retention_mode, row_limit::BIGINT AS row_limit,
    (SELECT count(*) FROM ranked) AS rows_before, count(history_id) AS rows_after,
    (SELECT count(*) FROM ranked) - count(history_id) AS deleted_count,
    min(history_id) AS min_history_id, max(history_id) AS max_history_id,
    min(moment) AS min_date_time, max(moment) AS max_date_time,
    CASE
        WHEN retention_mode = 'off' THEN NULL
        WHEN count(history_id) < (SELECT count(*) FROM ranked) THEN 'retention_applied'
        ELSE 'retention_noop'
    END AS status
FROM (
    SELECT retention_mode, unnest([500, 60000]) AS row_limit
    FROM unnest(['off', 'max_rows', 'max_months', 'both']) AS modes(retention_mode)
)
LEFT JOIN ranked
    ON (retention_mode IN ('off', 'max_months') OR place <= row_limit)
    AND (retention_mode IN ('off', 'max_rows') OR moment >= TIMESTAMPTZ '2026-02-28 12:00:00+08')
GROUP BY retention_mode, row_limit
