SELECT DISTINCT
    * EXCLUDE (chkbox, showcheckbox, cells, is_sound),
    AS_TEXT(cells.chkbox) AS chkbox_raw,
    AS_TEXT(cells.showcheckbox) AS showcheckbox_raw
FROM judged_height
