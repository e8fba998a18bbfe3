-- uses: body_passes
WITH seen AS (
    SELECT *, trim(serial_number, ' ' || chr(9)) AS stripped FROM inspections
), unlinked AS (
    SELECT *, CASE
        WHEN stripped IN (SELECT vehicle_id FROM body_passes) THEN 'trimmed'
        WHEN length(stripped) = 14 THEN 'unregistered'
    END AS known
    FROM seen ANTI JOIN body_passes ON vehicle_id = serial_number
), claims AS (
    SELECT history_id, vehicle_id, count(*) OVER (PARTITION BY p.id) AS claimants
    FROM unlinked AS u JOIN body_passes AS p
        ON rw_station_id = 'LT' || tunnel || '05' AND tunnel BETWEEN 1 AND 3
        AND date_evt BETWEEN date_time - INTERVAL 600 SECOND AND date_time
    WHERE known IS NULL AND NOT EXISTS (
        FROM (SELECT unnest([serial_number, stripped]) AS serial, date_time FROM seen) AS own
        WHERE serial = p.vehicle_id
            AND own.date_time BETWEEN p.date_evt AND p.date_evt + INTERVAL 600 SECOND
    )
)
SELECT history_id, serial_number,
    coalesce(known, CASE
        WHEN bodies IS NULL THEN 'no_candidate'
        WHEN bodies = 1 AND claimants = 1 THEN 'matched'
        ELSE 'ambiguous'
    END) AS outcome,
    CASE outcome WHEN 'trimmed' THEN stripped WHEN 'matched' THEN body END AS vehicle_id,
    if(known IS NULL, coalesce(bodies, 0), NULL) AS candidate_count
FROM unlinked LEFT JOIN (
    SELECT history_id, count(DISTINCT vehicle_id) AS bodies, max(claimants) AS claimants,
        min(vehicle_id) AS body
    FROM claims
    GROUP BY history_id
) USING (history_id)
