-- uses: decode_tag_frames
SELECT e.*, process_area
FROM decode_tag_frames AS e JOIN rb_positions ON id = position_id
WHERE event_kind = 'body'
