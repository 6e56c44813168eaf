SELECT
    packet_id,
    table_name,
    first(status ORDER BY e.logged_at DESC, e.status <> 'loaded', e.status <> 'failed') AS status,
    max(logged_at) AS logged_at,
    count(*) FILTER (e.status = 'started') AS n_started,
    count(*) FILTER (e.status = 'failed') AS n_failed,
    bool_or(e.status = 'loaded') AS ever_loaded
FROM (SELECT DISTINCT * FROM ingest_log WHERE status IN ('started', 'failed', 'loaded')) e
GROUP BY packet_id, table_name
