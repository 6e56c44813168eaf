SELECT
    f.packet_id,
    file_name,
    stem AS table_name,
    CASE
        WHEN count(status) = 0 THEN 'new'
        WHEN count(*) FILTER (status = 'loaded') = 0 THEN 'unfinished'
        WHEN landed_at > max(logged_at) FILTER (status = 'loaded') THEN 'changed'
    END AS need,
    landed_at,
    max(logged_at) FILTER (status = 'loaded') AS last_loaded_at
FROM data_files f
LEFT JOIN ingest_log l ON l.packet_id = f.packet_id AND l.table_name = stem
WHERE is_table
GROUP BY f.packet_id, file_name, stem, landed_at
HAVING need IS NOT NULL
