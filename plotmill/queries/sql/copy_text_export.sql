SELECT array_to_string(
    list_transform(
        [
            packet_id::VARCHAR,
            primarykey,
            plotid,
            datevisited::VARCHAR,
            ecologicalsiteid,
            CASE WHEN longitude_nad83 IS NOT NULL THEN trim(cells.longitude_nad83, ' ') END,
            CASE WHEN latitude_nad83 IS NOT NULL THEN trim(cells.latitude_nad83, ' ') END,
            elevation::VARCHAR,
            notes,
            projectkey
        ],
        lambda cell: coalesce(regexp_replace(cell, '[\\\n\r\t]', '', 'g'), '\N')
    ),
    chr(9)
) AS copy_line
FROM judged_header
