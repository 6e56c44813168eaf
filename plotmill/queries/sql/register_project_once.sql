SELECT
    projectkey,
    packet_id AS first_packet_id,
    received_at AS registered_at,
    project_name,
    curator,
    count(*) OVER (PARTITION BY projectkey) - 1 AS n_repeats
FROM packets
WHERE projectkey IS NOT NULL
QUALIFY packet_id = min(packet_id) OVER (PARTITION BY projectkey)
