-- uses: refresh_defect_summary
SELECT *
FROM (SELECT * FROM refresh_defect_summary ORDER BY history_id DESC LIMIT 60000)
WHERE date_time >= TIMESTAMPTZ '2026-02-28 12:00:00+08'
