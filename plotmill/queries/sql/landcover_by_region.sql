WITH classed AS (
    SELECT -125 + (px + 0.5::DOUBLE) / 32 AS x, 50 - (py + 0.5::DOUBLE) / 32 AS y, class_value, true AS is_pixel
    FROM raster_pixels
    UNION ALL
    SELECT x, y, class_value, false
    FROM settled_visits JOIN raster_pixels ON px = floor((x + 125) * 32) AND py = floor((50 - y) * 32)
)
SELECT
    polygon_id,
    class_value,
    class_name,
    count(*) FILTER (is_pixel) AS n_pixels,
    n_pixels / nullif(sum(n_pixels) OVER (PARTITION BY polygon_id), 0) AS pixel_share,
    count(*) FILTER (NOT is_pixel) AS n_visits
FROM classed JOIN WITHIN(classed) USING (x, y) JOIN landcover_classes USING (class_value)
WHERE layer = 'mlra'
GROUP BY polygon_id, class_value, class_name
