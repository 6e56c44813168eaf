SELECT table_name, primarykey, count(*) AS n_rows, count(DISTINCT packet_id) AS n_packets,
    min(packet_id) AS first_packet_id
FROM (
    SELECT DISTINCT 'dataHeader' AS table_name, * FROM typed_header
    UNION ALL BY NAME
    SELECT DISTINCT 'geoIndicators' AS table_name, * FROM typed_indicators WHERE primarykey IS NOT NULL
)
GROUP BY table_name, primarykey
HAVING n_rows > 1 OR primarykey IS NULL
