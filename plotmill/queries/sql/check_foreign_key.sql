SELECT table_name, primarykey AS key_value, count(*) AS n_rows, count(DISTINCT packet_id) AS n_packets
FROM staged_keys ANTI JOIN typed_header USING (primarykey)
WHERE primarykey IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'tblProject', projectkey, count(*), count(*)
FROM packets
WHERE projectkey IS NOT NULL
GROUP BY projectkey
HAVING NOT bool_or(packet_id IN (SELECT packet_id FROM data_header))
