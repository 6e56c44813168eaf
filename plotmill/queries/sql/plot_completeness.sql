SELECT
    primarykey,
    count(*) FILTER (table_name = 'dataHeader') AS n_header,
    count(*) FILTER (table_name = 'dataLPI') AS n_lpi,
    count(*) FILTER (table_name = 'dataHeight') AS n_height,
    count(*) FILTER (table_name = 'dataGap') AS n_gap,
    count(*) FILTER (table_name = 'geoIndicators') AS n_indicators,
    count(DISTINCT packet_id) AS n_packets,
    count(DISTINCT table_name) = 5 AS is_complete
FROM staged_keys
WHERE primarykey IS NOT NULL
GROUP BY primarykey
