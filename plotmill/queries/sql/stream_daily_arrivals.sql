SELECT
    landed_at::DATE AS landed_on,
    CASE
        WHEN prefix(file_name, '~$') OR suffix(file_name, '.ldb') THEN 'lock'
        WHEN suffix(file_name, '.xlsx') THEN 'workbook'
        WHEN file_name = 'ready.ok' THEN 'marker'
        WHEN suffix(file_name, '.csv') THEN 'csv'
        ELSE 'other'
    END AS kind,
    count(*) AS n_files,
    count(DISTINCT packet_id) AS n_packets,
    sum(octet_length(file_bytes))::BIGINT AS total_bytes
FROM drop_files
GROUP BY ALL
