WITH openings AS (
    SELECT packet_id, landed_at
    FROM (SELECT DISTINCT packet_id, landed_at FROM drop_files)
    QUALIFY coalesce(
        landed_at > lag(landed_at) OVER (PARTITION BY packet_id ORDER BY landed_at) + INTERVAL 30 MINUTE,
        true
    )
)
SELECT
    packet_id,
    o.landed_at AS started_at,
    max(f.landed_at) AS ended_at,
    count(*) AS n_files,
    sum(octet_length(file_bytes))::BIGINT AS total_bytes,
    bool_or(file_name = 'ready.ok') AS has_marker
FROM drop_files f ASOF JOIN openings o USING (packet_id, landed_at)
GROUP BY packet_id, o.landed_at
