SELECT *, longitude_nad83 + 0 * latitude_nad83 AS x, latitude_nad83 + 0 * longitude_nad83 AS y
FROM current_header
QUALIFY count(*) OVER (PARTITION BY primarykey) = 1
