SELECT
    polygon_id,
    layer,
    area_deg2,
    count(primarykey) AS n_visits,
    count(DISTINCT plotid) AS n_plots,
    count(*) FILTER (n_polygons > 1) AS n_shared,
    max(datevisited) AS last_visited
FROM (SELECT polygon_id, layer, abs(sum(x1 * y2 - x2 * y1)) / 2 AS area_deg2 FROM polygon_edges GROUP BY ALL)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY primarykey, layer) AS n_polygons FROM visit_polygons)
    USING (polygon_id, layer)
GROUP BY ALL
