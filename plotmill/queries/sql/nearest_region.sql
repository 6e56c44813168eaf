WITH unlabelled AS (
    SELECT primarykey, x, y
    FROM settled_visits ANTI JOIN (SELECT * FROM visit_polygons WHERE layer = 'mlra') USING (primarykey)
    WHERE x IS NOT NULL
),
to_edges AS (
    SELECT
        primarykey,
        polygon_id,
        ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / nullif((x2 - x1) ** 2 + (y2 - y1) ** 2, 0) AS along,
        least(greatest(coalesce(along, 0), 0), 1) AS t,
        sqrt((x - x1 - t * (x2 - x1)) ** 2 + (y - y1 - t * (y2 - y1)) ** 2) AS d
    FROM unlabelled JOIN polygon_edges ON y BETWEEN least(y1, y2) - 1 AND greatest(y1, y2) + 1
    WHERE layer = 'mlra'
),
to_polygons AS (
    SELECT *, min(d) OVER (PARTITION BY primarykey) AS distance_deg
    FROM (SELECT primarykey, polygon_id, min(CASE WHEN d < 1e-9 THEN 0 ELSE d END) AS d FROM to_edges GROUP BY ALL)
),
nearest AS (
    SELECT primarykey, min(polygon_id) AS polygon_id, distance_deg
    FROM to_polygons
    WHERE d <= distance_deg + 1e-9 AND distance_deg <= 0.5
    GROUP BY ALL
)
SELECT primarykey, polygon_id, mlrarsym, distance_deg
FROM unlabelled LEFT JOIN nearest USING (primarykey) LEFT JOIN gis_polygons USING (polygon_id)
