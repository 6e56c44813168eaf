SELECT polygon_id, layer, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
FROM (
    SELECT polygon_id, layer, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (SELECT polygon_id, layer, unnest(rings) AS ring FROM gis_polygons)
)
