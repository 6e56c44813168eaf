SELECT
    *,
    (formdate IS NOT NULL OR IS_MISSING(cells.formdate))
        AND (pointnbr IS NOT NULL OR IS_MISSING(cells.pointnbr))
        AND (pointloc IS NOT NULL OR IS_MISSING(cells.pointloc))
        AND (chkbox IS NOT NULL OR IS_MISSING(cells.chkbox)) AS is_sound
FROM (
    SELECT
        packet_id,
        AS_TEXT(raw.primarykey) AS primarykey,
        AS_TEXT(raw.linekey) AS linekey,
        AS_TEXT(raw.reckey) AS reckey,
        AS_DATE(raw.formdate) AS formdate,
        AS_TEXT(raw.observer) AS observer,
        AS_INTEGER(raw.pointnbr) AS pointnbr,
        AS_NUMBER(raw.pointloc) AS pointloc,
        AS_TEXT(raw.layer) AS layer,
        AS_TEXT(raw.code) AS code,
        AS_BIT(raw.chkbox) AS chkbox,
        raw AS cells
    FROM data_lpi raw
)
