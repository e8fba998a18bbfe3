-- uses: registry_by_scope
WITH early AS (SELECT * EXCLUDE (scope) FROM registry_by_scope WHERE scope = 'early'),
    late AS (SELECT * EXCLUDE (scope) FROM registry_by_scope WHERE scope = 'late')
SELECT * FROM early ANTI JOIN late USING (vehicle_id)
UNION ALL
SELECT * FROM late ANTI JOIN early USING (vehicle_id)
UNION ALL
SELECT late.* REPLACE (
    early.first_seen_at AS first_seen_at,
    early.first_rw_station AS first_rw_station,
    early.first_body_type AS first_body_type,
    early.station_pass_count + late.station_pass_count AS station_pass_count,
    ifnull(late.retention_checkpoint_station, early.retention_checkpoint_station)
        AS retention_checkpoint_station,
    ifnull(late.retention_checkpoint_pass_at, early.retention_checkpoint_pass_at)
        AS retention_checkpoint_pass_at
)
FROM late JOIN early ON late.vehicle_id = early.vehicle_id
