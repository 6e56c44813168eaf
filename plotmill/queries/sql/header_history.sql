SELECT
    primarykey,
    (row_number() OVER in_order)::INTEGER AS version_no,
    packet_id,
    plotid,
    datevisited,
    ecologicalsiteid,
    longitude_nad83,
    latitude_nad83,
    elevation,
    notes,
    received_at AS valid_from,
    lead(received_at) OVER in_order AS valid_to,
    valid_to IS NULL AS is_latest
FROM (
    SELECT *
    FROM header_offers JOIN packets USING (packet_id)
    QUALIFY visit IS DISTINCT FROM lag(visit) OVER (PARTITION BY primarykey ORDER BY packet_id)
)
WINDOW in_order AS (PARTITION BY primarykey ORDER BY packet_id)
