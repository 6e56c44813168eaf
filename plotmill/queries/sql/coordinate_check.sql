WITH readings AS (
    SELECT x, y FROM settled_visits
    UNION SELECT -x, y FROM settled_visits
    UNION SELECT y, x FROM settled_visits
),
in_state AS (
    SELECT x, y, arg_min_null(stusps, polygon_id) AS state
    FROM WITHIN(readings) JOIN gis_polygons USING (polygon_id, layer)
    WHERE layer = 'state'
    GROUP BY x, y
)
SELECT
    primarykey,
    CASE
        WHEN v.x IS NULL THEN 'no_point'
        WHEN v.x = 0 AND v.y = 0 THEN 'placeholder'
        WHEN signed.x IS NOT NULL THEN 'sign'
        WHEN swapped.x IS NOT NULL THEN 'swapped'
        WHEN abs(v.x) > 180 OR abs(v.y) > 90 THEN 'out_of_range'
        ELSE 'outside'
    END AS diagnosis,
    CASE diagnosis WHEN 'sign' THEN signed.x WHEN 'swapped' THEN swapped.x END AS fixed_x,
    CASE diagnosis WHEN 'sign' THEN signed.y WHEN 'swapped' THEN swapped.y END AS fixed_y,
    CASE diagnosis WHEN 'sign' THEN signed.state WHEN 'swapped' THEN swapped.state END AS state
FROM (SELECT * FROM settled_visits ANTI JOIN in_state USING (x, y)) v
LEFT JOIN in_state signed ON signed.x = -v.x AND signed.y = v.y
LEFT JOIN in_state swapped ON swapped.x = v.y AND swapped.y = v.x
