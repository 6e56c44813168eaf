SELECT
    * EXCLUDE (projectkey),
    (plotid, datevisited, ecologicalsiteid, longitude_nad83, latitude_nad83, elevation, notes) AS visit
FROM (SELECT DISTINCT * FROM typed_header WHERE primarykey IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY packet_id, primarykey) = 1
