SELECT
    packet_id,
    primarykey,
    reckey,
    pointnbr,
    cells.chkbox AS chkbox_raw,
    chkbox,
    cells.showcheckbox AS showcheckbox_raw,
    showcheckbox,
    (chkbox IS NULL AND NOT IS_MISSING(cells.chkbox))::INTEGER
        + (showcheckbox IS NULL AND NOT IS_MISSING(cells.showcheckbox))::INTEGER AS n_bad
FROM judged_height
