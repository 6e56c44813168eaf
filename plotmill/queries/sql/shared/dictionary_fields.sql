SELECT
    edition,
    CLEANED(d.table_name) AS table_name,
    CLEANED(d.field_name) AS field_name,
    min(row_no) AS first_row,
    arg_max_null(lower(CLEANED(d.data_type)), row_no) AS data_type,
    arg_max_null(field_length, row_no) AS field_length
FROM data_dictionary d
GROUP BY 1, 2, 3
