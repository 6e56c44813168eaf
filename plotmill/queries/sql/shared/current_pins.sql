SELECT
    primarykey,
    packet_id,
    count(code) FILTER (layer IN ('TopCanopy', 'Lower1', 'Lower2', 'Lower3')) > 0 AS is_foliar,
    count(*) FILTER (layer = 'SoilSurface' AND code = 'S') > 0 AS has_soil
FROM current_lpi
WHERE reckey IS NOT NULL AND pointnbr IS NOT NULL
GROUP BY primarykey, packet_id, reckey, pointnbr
