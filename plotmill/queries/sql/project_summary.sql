SELECT
    p.projectkey,
    count(DISTINCT packet_id) AS n_packets,
    max(received_at) AS last_received_at,
    count(primarykey) AS n_visits,
    count(DISTINCT plotid) AS n_plots,
    min(datevisited) AS first_visited,
    max(datevisited) AS last_visited,
    coalesce(string_agg(DISTINCT stusps, ',' ORDER BY stusps), '') AS states
FROM packets p
LEFT JOIN settled_visits USING (packet_id)
LEFT JOIN (SELECT * FROM visit_regions WHERE layer = 'state') USING (primarykey)
WHERE p.projectkey IS NOT NULL
GROUP BY p.projectkey
