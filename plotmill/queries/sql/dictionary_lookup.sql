SELECT
    edition,
    table_name,
    field_name,
    row_number() OVER (PARTITION BY edition, table_name ORDER BY first_row)::INTEGER AS field_no,
    data_type,
    field_length,
    data_type IN (
        'text', 'varchar', 'geometry', 'postgis.geometry', 'smallint', 'integer', 'bigint', 'bit',
        'real', 'double precision', 'numeric', 'date', 'timestamp'
    ) AS is_known
FROM dictionary_fields
