SELECT table_name, packet_id, primarykey, count(*) AS n_rows
FROM staged_keys ANTI JOIN typed_header USING (packet_id, primarykey)
WHERE table_name <> 'dataHeader'
GROUP BY ALL
