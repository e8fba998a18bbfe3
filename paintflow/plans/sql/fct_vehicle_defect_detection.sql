-- uses: refresh_defect_summary
SELECT history_id, trim(serial_number, ' ') AS vehicle_id,
    * EXCLUDE (history_id, serial_number) RENAME (date_time AS detect_time)
FROM refresh_defect_summary
WHERE vehicle_id <> ''
