SELECT
    table_name,
    packet_id,
    column_name,
    (content -> 'cells') ->> column_name AS raw_cell,
    content ->> column_name AS typed_value
FROM (SELECT *, unnest(json_keys(content, 'cells')) AS column_name FROM staged_rows)
WHERE column_name <> 'packet_id'
