SELECT
    packet_id,
    primarykey,
    h.projectkey AS claimed_key,
    p.projectkey,
    h.projectkey IS DISTINCT FROM p.projectkey AS is_changed,
    TIMESTAMP '2024-01-01' AS dateloadedindb
FROM typed_header h LEFT JOIN packets p USING (packet_id)
