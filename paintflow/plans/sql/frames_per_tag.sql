-- uses: parsed_frames
SELECT address AS tag, count(*) AS frame_count, sum(count(*)) OVER ()::BIGINT AS total_frames
FROM parsed_frames
WHERE problem IS NULL
GROUP BY address
