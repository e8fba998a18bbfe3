-- uses: real_defects
WITH lags AS (
    SELECT history_id,
        ifnull(pending - 1, (SELECT max(i.history_id) FROM inspections AS i)) - history_id AS lag
    FROM (FROM real_defects SEMI JOIN inspections USING (history_id) WHERE written_at IS NOT NULL)
    ASOF LEFT JOIN (
        SELECT DISTINCT date_time, min(history_id) OVER (ORDER BY date_time DESC) AS pending
        FROM inspections
    ) ON written_at <= date_time
)
SELECT replay_window, count(history_id) AS missed_defects,
    count(DISTINCT history_id) AS affected_inspections,
    count(history_id) / (SELECT nullif(count(*), 0) FROM lags) AS missed_share
FROM unnest([10, 100, 500, 2000, 10000]::BIGINT[]) AS windows(replay_window)
LEFT JOIN lags ON lag >= replay_window
GROUP BY replay_window
