WITH RECURSIVE batches(batch_no, before, after) AS (
    SELECT 0::BIGINT, -1::BIGINT, 0::BIGINT
    UNION ALL
    SELECT batch_no + 1, after, coalesce(
        (SELECT list_max(min(history_id, 2000)) FROM inspections WHERE history_id > after), after
    )
    FROM batches
    WHERE after > before
)
SELECT batch_no, if(after > before, 'new_and_replay', 'replay_only') AS batch_type,
    count(*) FILTER (history_id > before) AS new_count,
    count(*) FILTER (history_id <= before) AS replay_count, count(*) AS candidate_count,
    min(history_id) AS batch_min_history_id, max(history_id) AS batch_max_history_id,
    before AS watermark_before, after AS watermark_after
FROM batches JOIN inspections ON history_id > greatest(before - 500, 0) AND history_id <= after
GROUP BY batch_no, before, after
