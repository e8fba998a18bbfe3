SELECT file_id, kind, TRY_CAST(json_text AS JSON) AS document
FROM config_files
