SELECT
    table_name,
    raw_cell,
    AS_DATE(raw_cell) AS parsed,
    CASE WHEN IS_MISSING(raw_cell) THEN 'missing' WHEN parsed IS NULL THEN 'bad' ELSE 'ok' END AS outcome,
    count(*) AS n_rows
FROM (
    SELECT 'dataHeader' AS table_name, datevisited AS raw_cell FROM data_header
    UNION ALL SELECT 'dataLPI', formdate FROM data_lpi
    UNION ALL SELECT 'dataHeight', formdate FROM data_height
    UNION ALL SELECT 'dataGap', formdate FROM data_gap
)
GROUP BY table_name, raw_cell
