SELECT *, CASE WHEN has_true_false THEN 'TRUE/FALSE' WHEN has_y_n THEN 'Y/N' ELSE 'none' END AS tokens
FROM (
    SELECT
        packet_id,
        table_name,
        column_name,
        count(*) FILTER (cell IN ('TRUE', 'FALSE')) > 0 AS has_true_false,
        count(*) FILTER (cell IN ('Y', 'N')) > 0 AS has_y_n,
        count(*) FILTER (cell = '0') > 0 AS has_zero
    FROM (
        SELECT packet_id, 'dataLPI' AS table_name, 'chkbox' AS column_name, chkbox AS cell FROM data_lpi
        UNION ALL SELECT packet_id, 'dataHeight', 'chkbox', chkbox FROM data_height
        UNION ALL SELECT packet_id, 'dataHeight', 'showcheckbox', showcheckbox FROM data_height
        UNION ALL SELECT packet_id, 'dataGap', 'perennials', perennials FROM data_gap
    )
    GROUP BY ALL
)
