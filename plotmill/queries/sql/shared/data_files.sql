SELECT *, stem IN (SELECT table_name FROM fields_in_force) AS is_table
FROM (SELECT *, regexp_replace(file_name, '\.[^.]*$', '') AS stem FROM drop_files)
WHERE NOT (suffix(file_name, '.xlsx') OR suffix(file_name, '.ldb') OR prefix(file_name, '~$'))
