SELECT
    c.table_name,
    column_name,
    count(*) AS n_rows,
    count(*) FILTER (IS_MISSING(raw_cell)) AS n_missing,
    count(*) FILTER (typed_value IS NULL AND NOT IS_MISSING(raw_cell)) AS n_bad,
    count(DISTINCT CASE WHEN is_numeric THEN (typed_value::DOUBLE + 0)::VARCHAR ELSE typed_value END) AS n_distinct,
    min(CASE WHEN is_numeric THEN typed_value::DOUBLE END) AS min_value,
    max(CASE WHEN is_numeric THEN typed_value::DOUBLE END) AS max_value,
    max(length(AS_TEXT(raw_cell)))::INTEGER AS max_length
FROM staged_cells c
JOIN (
    SELECT *, data_type IN ('integer', 'numeric', 'double precision', 'bit') AS is_numeric FROM fields_in_force
) f ON f.table_name = c.table_name AND lower(field_name) = column_name
GROUP BY ALL
