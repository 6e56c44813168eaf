WITH gaps AS (
    SELECT DISTINCT packet_id, primarykey, reckey, rectype, gapstart, gapend,
        max(linelengthamount) OVER (PARTITION BY packet_id, primarykey, reckey, rectype) AS metres
    FROM typed_gap
    WHERE COLUMNS(['primarykey', 'reckey', 'rectype', 'gapstart', 'gapend']) IS NOT NULL
)
SELECT *
FROM (
    SELECT * EXCLUDE (metres), CASE
        WHEN gapend <= gapstart THEN 'backwards'
        WHEN gapstart < 0 OR gapend > 100 * metres::BIGINT THEN 'off_line'
        WHEN EXISTS (
            SELECT 1 FROM gaps o
            WHERE o.packet_id = g.packet_id AND o.primarykey = g.primarykey
                AND o.reckey = g.reckey AND o.rectype = g.rectype
                AND (o.gapstart <> g.gapstart OR o.gapend <> g.gapend)
                AND greatest(o.gapstart, g.gapstart) < least(o.gapend, g.gapend)
        ) THEN 'overlap'
    END AS fault
    FROM gaps g
)
WHERE fault IS NOT NULL
