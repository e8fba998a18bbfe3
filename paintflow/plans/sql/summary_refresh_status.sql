WITH entries AS (
    SELECT * EXCLUDE (job_name, source_db_host, source_db_name)
    FROM refresh_log
    WHERE job_name = 'defect_summary'
)
SELECT row_number() OVER (ORDER BY id DESC)::INT AS rank_no, *
FROM entries, (
    SELECT (SELECT arg_max(watermark_after, id) FROM entries) AS current_watermark,
        count(*) AS summary_rows, min(history_id) AS min_history_id,
        ifnull(max(history_id), 0) AS max_history_id,
        timezone('Asia/Shanghai', min(date_time)) AS min_date_time,
        timezone('Asia/Shanghai', max(date_time)) AS max_date_time
    FROM inspections
)
QUALIFY rank_no <= 5
