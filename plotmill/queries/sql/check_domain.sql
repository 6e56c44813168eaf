SELECT
    c.table_name,
    packet_id,
    column_name,
    raw_cell,
    CASE WHEN typed_value IS NULL THEN 'type' ELSE 'length' END AS violation,
    count(*) AS n_rows
FROM staged_cells c
JOIN fields_in_force f ON f.table_name = c.table_name AND lower(field_name) = column_name
WHERE NOT IS_MISSING(raw_cell)
    AND (typed_value IS NULL OR data_type IN ('text', 'varchar') AND length(raw_cell) > field_length)
GROUP BY ALL
