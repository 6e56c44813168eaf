SELECT
    packet_id,
    file_name,
    stem,
    octet_length(file_bytes) AS size_bytes,
    landed_at,
    is_table,
    count(*) OVER (PARTITION BY packet_id, stem) > 1 AS stem_repeated
FROM data_files
