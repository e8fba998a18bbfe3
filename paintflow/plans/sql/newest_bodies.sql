-- uses: rebuild_body_registry
SELECT row_number() OVER (ORDER BY first_seen_at DESC, vehicle_id)::INT AS rank_no, *
FROM rebuild_body_registry
QUALIFY rank_no <= 10
