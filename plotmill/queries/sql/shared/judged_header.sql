SELECT
    *,
    (datevisited IS NOT NULL OR IS_MISSING(cells.datevisited))
        AND (longitude_nad83 IS NOT NULL OR IS_MISSING(cells.longitude_nad83))
        AND (latitude_nad83 IS NOT NULL OR IS_MISSING(cells.latitude_nad83))
        AND (elevation IS NOT NULL OR IS_MISSING(cells.elevation)) AS is_sound
FROM (
    SELECT
        packet_id,
        AS_TEXT(raw.primarykey) AS primarykey,
        AS_TEXT(raw.plotid) AS plotid,
        AS_DATE(raw.datevisited) AS datevisited,
        AS_TEXT(raw.ecologicalsiteid) AS ecologicalsiteid,
        AS_NUMBER(raw.longitude_nad83) AS longitude_nad83,
        AS_NUMBER(raw.latitude_nad83) AS latitude_nad83,
        AS_INTEGER(raw.elevation) AS elevation,
        AS_TEXT(raw.notes) AS notes,
        AS_TEXT(raw.projectkey) AS projectkey,
        raw AS cells
    FROM data_header raw
)
