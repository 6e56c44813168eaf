SELECT DISTINCT * EXCLUDE (cells, is_sound)
FROM judged_lpi SEMI JOIN typed_header USING (packet_id, primarykey)
WHERE is_sound
