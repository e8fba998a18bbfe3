-- uses: dim_process_area, dim_vehicle_profile, mart_vehicle_quality_360, mart_abnormal_vehicle_current
SELECT 'defect_summary' AS table_name, count(*) AS row_count, NULL::BIGINT AS vehicle_count,
    ifnull(sum(total_defect_count), 0)::BIGINT AS defect_total
FROM refresh_defect_summary
UNION ALL
SELECT 'body_registry', count(*), count(DISTINCT vehicle_id), NULL FROM rebuild_body_registry
UNION ALL
SELECT 'fct_position_current_all', count(*), count(DISTINCT vehicle_id), NULL
FROM fct_position_current_all
UNION ALL
SELECT 'fct_vehicle_position_current', count(*), count(DISTINCT vehicle_id), NULL
FROM fct_vehicle_position_current
UNION ALL
SELECT 'fct_abnormal_vehicle_current', count(*), count(DISTINCT vehicle_id), NULL
FROM fct_abnormal_vehicle_current
UNION ALL
SELECT 'fct_vehicle_defect_detection', count(*), count(DISTINCT vehicle_id),
    ifnull(sum(total_defect_count), 0)::BIGINT
FROM fct_vehicle_defect_detection
UNION ALL
SELECT 'fct_vehicle_defect_enriched', count(*), count(DISTINCT vehicle_id),
    ifnull(sum(total_defect_count), 0)::BIGINT
FROM fct_vehicle_defect_enriched
UNION ALL
SELECT 'dim_process_area', count(*), NULL, NULL FROM dim_process_area
UNION ALL
SELECT 'dim_vehicle_profile', count(*), count(DISTINCT vehicle_id), NULL FROM dim_vehicle_profile
UNION ALL
SELECT 'mart_vehicle_quality_360', count(*), count(DISTINCT vehicle_id),
    ifnull(sum(total_defect_count), 0)::BIGINT
FROM mart_vehicle_quality_360
UNION ALL
SELECT 'mart_abnormal_vehicle_current', count(*), count(DISTINCT vehicle_id), NULL
FROM mart_abnormal_vehicle_current
UNION ALL
SELECT 'mart_position_current_overview', count(*), count(DISTINCT vehicle_id), NULL
FROM mart_position_current_overview
