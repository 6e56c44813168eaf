WITH around AS (
    SELECT primarykey, dx = 0 AND dy = 0 AS is_centre, pixel_value, class_value
    FROM (SELECT *, unnest([-1, 0, 1]) AS dy FROM (SELECT *, unnest([-1, 0, 1]) AS dx FROM settled_visits))
    LEFT JOIN raster_pixels ON px = floor((x + 125) * 32) + dx AND py = floor((50 - y) * 32) + dy
)
SELECT
    primarykey,
    (max(pixel_value) FILTER (is_centre))::INTEGER AS modis_val,
    count(class_value)::INTEGER AS n_classed,
    first(class_value ORDER BY n_alike DESC, class_value)::INTEGER AS majority_value
FROM (SELECT *, count(class_value) OVER (PARTITION BY primarykey, class_value) AS n_alike FROM around)
GROUP BY primarykey
