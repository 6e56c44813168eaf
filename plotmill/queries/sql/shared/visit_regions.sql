SELECT * EXCLUDE (rings)
FROM (SELECT primarykey, min(polygon_id) AS polygon_id FROM visit_polygons GROUP BY primarykey, layer)
JOIN gis_polygons USING (polygon_id)
