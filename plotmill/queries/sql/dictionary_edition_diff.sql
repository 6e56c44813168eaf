WITH steps AS (
    SELECT edition, lag(edition) OVER (ORDER BY edition) AS previous
    FROM (SELECT DISTINCT edition FROM data_dictionary)
    QUALIFY previous IS NOT NULL
),
older AS (SELECT s.edition, f.* EXCLUDE (edition) FROM steps s JOIN dictionary_fields f ON f.edition = previous),
newer AS (SELECT * FROM dictionary_fields SEMI JOIN steps USING (edition))
SELECT
    edition,
    table_name,
    field_name,
    CASE
        WHEN older.data_type IS NULL THEN 'added'
        WHEN newer.data_type IS NULL THEN 'removed'
        WHEN older.data_type <> newer.data_type THEN 'retyped'
        WHEN older.field_length IS DISTINCT FROM newer.field_length THEN 'resized'
    END AS outcome,
    older.data_type AS old_type,
    newer.data_type AS new_type,
    older.field_length AS old_length,
    newer.field_length AS new_length
FROM older FULL JOIN newer USING (edition, table_name, field_name)
WHERE outcome IS NOT NULL
