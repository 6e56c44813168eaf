SELECT
    *,
    (baresoilcover IS NOT NULL OR IS_MISSING(cells.baresoilcover))
        AND (totalfoliarcover IS NOT NULL OR IS_MISSING(cells.totalfoliarcover))
        AND (shrubcover IS NOT NULL OR IS_MISSING(cells.shrubcover))
        AND (grasscover IS NOT NULL OR IS_MISSING(cells.grasscover))
        AND (meanheight IS NOT NULL OR IS_MISSING(cells.meanheight)) AS is_sound
FROM (
    SELECT
        packet_id,
        AS_TEXT(raw.primarykey) AS primarykey,
        AS_NUMBER(raw.baresoilcover) AS baresoilcover,
        AS_NUMBER(raw.totalfoliarcover) AS totalfoliarcover,
        AS_NUMBER(raw.shrubcover) AS shrubcover,
        AS_NUMBER(raw.grasscover) AS grasscover,
        AS_NUMBER(raw.meanheight) AS meanheight,
        AS_TEXT(raw.wkb_geometry) AS wkb_geometry,
        raw AS cells
    FROM geo_indicators raw
)
