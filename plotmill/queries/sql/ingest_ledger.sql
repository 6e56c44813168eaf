WITH fates AS (
    SELECT table_name, packet_id, CASE
        WHEN NOT is_sound THEN 'bad'
        WHEN row_number() OVER (PARTITION BY table_name, json_merge_patch(content, '{"cells": null}')) > 1
        THEN 'duplicate'
        WHEN has_header THEN 'loadable'
        ELSE 'orphan'
    END AS fate
    FROM staged_rows
    LEFT JOIN (SELECT DISTINCT packet_id, primarykey, true AS has_header FROM judged_header WHERE is_sound)
        USING (packet_id, primarykey)
)
SELECT
    packet_id,
    table_name,
    projectkey,
    count(*) AS rows_read,
    count(*) FILTER (fate = 'bad') AS rows_bad,
    count(*) FILTER (fate = 'duplicate') AS rows_duplicate,
    count(*) FILTER (fate = 'orphan') AS rows_orphan,
    count(*) FILTER (fate = 'loadable') AS rows_loadable,
    TIMESTAMP '2024-01-01' AS logged_at
FROM fates LEFT JOIN packets USING (packet_id)
GROUP BY packet_id, table_name, projectkey
