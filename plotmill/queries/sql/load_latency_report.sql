SELECT
    stem AS table_name,
    date_trunc('month', landed_at)::DATE AS landed_month,
    count(*) AS n_files,
    count(wait) AS n_loaded,
    median(wait)::DOUBLE AS median_wait_s,
    max(wait) AS max_wait_s
FROM (
    SELECT stem, landed_at, (
        SELECT (epoch_us(min(logged_at)) - epoch_us(landed_at)) // 1000000
        FROM ingest_log l
        WHERE l.packet_id = f.packet_id AND table_name = stem AND status = 'loaded' AND logged_at >= landed_at
    ) AS wait
    FROM (SELECT packet_id, stem, landed_at FROM data_files WHERE is_table) f
)
GROUP BY ALL
