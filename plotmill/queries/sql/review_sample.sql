SELECT
    primarykey,
    p.projectkey,
    row_number() OVER (PARTITION BY p.projectkey ORDER BY sha256(primarykey)) AS draw_no,
    count(*) OVER (PARTITION BY p.projectkey) AS n_visits,
    n_visits / ceil(n_visits / 10) AS weight
FROM settled_visits LEFT JOIN packets p USING (packet_id)
QUALIFY draw_no <= ceil(n_visits / 10)
