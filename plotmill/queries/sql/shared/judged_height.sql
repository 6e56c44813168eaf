SELECT
    *,
    (formdate IS NOT NULL OR IS_MISSING(cells.formdate))
        AND (measure IS NOT NULL OR IS_MISSING(cells.measure))
        AND (linelengthamount IS NOT NULL OR IS_MISSING(cells.linelengthamount))
        AND (pointnbr IS NOT NULL OR IS_MISSING(cells.pointnbr))
        AND (height IS NOT NULL OR IS_MISSING(cells.height))
        AND (chkbox IS NOT NULL OR IS_MISSING(cells.chkbox))
        AND (showcheckbox IS NOT NULL OR IS_MISSING(cells.showcheckbox)) AS is_sound
FROM (
    SELECT
        packet_id,
        AS_TEXT(raw.primarykey) AS primarykey,
        AS_TEXT(raw.reckey) AS reckey,
        AS_DATE(raw.formdate) AS formdate,
        AS_INTEGER(raw.measure) AS measure,
        AS_INTEGER(raw.linelengthamount) AS linelengthamount,
        AS_INTEGER(raw.pointnbr) AS pointnbr,
        AS_TEXT(raw.growthform) AS growthform,
        AS_TEXT(raw.species) AS species,
        AS_NUMBER(raw.height) AS height,
        AS_BIT(raw.chkbox) AS chkbox,
        AS_BIT(raw.showcheckbox) AS showcheckbox,
        raw AS cells
    FROM data_height raw
)
