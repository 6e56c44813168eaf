WITH plots AS (SELECT *, longitude_nad83 AS x, latitude_nad83 AS y FROM typed_header),
regions AS (
    SELECT
        x,
        y,
        arg_min_null(stusps, polygon_id) FILTER (layer = 'state') AS state,
        arg_min_null(mlrarsym, polygon_id) FILTER (layer = 'mlra') AS mlrarsym,
        arg_min_null(us_l4name, polygon_id) FILTER (layer = 'ecoregion') AS us_l4name
    FROM WITHIN(plots) JOIN gis_polygons USING (polygon_id, layer)
    GROUP BY x, y
)
SELECT packet_id, primarykey, longitude_nad83, latitude_nad83, state, mlrarsym, us_l4name,
    class_name AS landcover
FROM plots
LEFT JOIN regions USING (x, y)
LEFT JOIN raster_pixels ON px = floor((x + 125) * 32) AND py = floor((50 - y) * 32)
