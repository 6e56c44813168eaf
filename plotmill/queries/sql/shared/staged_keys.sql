SELECT table_name, packet_id, AS_TEXT(primarykey) AS primarykey
FROM (
    SELECT 'dataHeader' AS table_name, packet_id, primarykey FROM data_header
    UNION ALL SELECT 'dataLPI', packet_id, primarykey FROM data_lpi
    UNION ALL SELECT 'dataHeight', packet_id, primarykey FROM data_height
    UNION ALL SELECT 'dataGap', packet_id, primarykey FROM data_gap
    UNION ALL SELECT 'geoIndicators', packet_id, primarykey FROM geo_indicators
)
