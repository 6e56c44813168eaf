SELECT
    table_name,
    column_name,
    count(*) AS n_rows,
    count(*) FILTER (is_null) AS n_null,
    count(DISTINCT packet_id) FILTER (is_null) AS n_packets,
    NOT bool_or(is_null) AS passed
FROM (
    SELECT table_name, 'primarykey' AS column_name, packet_id, primarykey IS NULL AS is_null FROM staged_keys
    UNION ALL SELECT 'dataHeader', 'datevisited', packet_id, datevisited IS NULL FROM typed_header
    UNION ALL SELECT 'dataHeader', 'longitude_nad83', packet_id, longitude_nad83 IS NULL FROM typed_header
    UNION ALL SELECT 'dataHeader', 'latitude_nad83', packet_id, latitude_nad83 IS NULL FROM typed_header
)
GROUP BY ALL
