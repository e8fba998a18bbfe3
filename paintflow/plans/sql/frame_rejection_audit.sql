-- uses: routed_frames
SELECT timezone('Asia/Shanghai', received_at)::DATE AS plant_day, outcome,
    count(*) AS frame_count, min(seq) AS first_seq
FROM routed_frames
GROUP BY ALL
