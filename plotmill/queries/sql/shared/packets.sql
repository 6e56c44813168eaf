SELECT
    packet_id,
    received_at,
    received_at < TIMESTAMP '2023-01-01' AS is_early,
    AS_TEXT(template.project_key) AS projectkey,
    template.project_name,
    template.curator
FROM (SELECT *, template_rows[1] AS template FROM staged_packets)
