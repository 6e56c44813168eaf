SELECT 'dataHeader' AS table_name, packet_id, primarykey, is_sound, to_json(t) AS content FROM judged_header t
UNION ALL SELECT 'dataLPI', packet_id, primarykey, is_sound, to_json(t) FROM judged_lpi t
UNION ALL SELECT 'dataHeight', packet_id, primarykey, is_sound, to_json(t) FROM judged_height t
UNION ALL SELECT 'dataGap', packet_id, primarykey, is_sound, to_json(t) FROM judged_gap t
UNION ALL SELECT 'geoIndicators', packet_id, primarykey, is_sound, to_json(t) FROM judged_indicators t
