SELECT
    *,
    (formdate IS NOT NULL OR IS_MISSING(cells.formdate))
        AND (linelengthamount IS NOT NULL OR IS_MISSING(cells.linelengthamount))
        AND (gapstart IS NOT NULL OR IS_MISSING(cells.gapstart))
        AND (gapend IS NOT NULL OR IS_MISSING(cells.gapend))
        AND (perennials IS NOT NULL OR IS_MISSING(cells.perennials)) AS is_sound
FROM (
    SELECT
        packet_id,
        AS_TEXT(raw.primarykey) AS primarykey,
        AS_TEXT(raw.reckey) AS reckey,
        AS_DATE(raw.formdate) AS formdate,
        AS_INTEGER(raw.linelengthamount) AS linelengthamount,
        AS_TEXT(raw.rectype) AS rectype,
        AS_INTEGER(raw.gapstart) AS gapstart,
        AS_INTEGER(raw.gapend) AS gapend,
        AS_BIT(raw.perennials) AS perennials,
        raw AS cells
    FROM data_gap raw
)
