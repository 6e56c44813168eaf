SELECT
    primarykey,
    packet_id,
    count(*) AS n_pins,
    100 * avg(is_foliar::INTEGER) AS foliar_pct,
    100 * avg((has_soil AND NOT is_foliar)::INTEGER) AS bare_pct
FROM current_pins
GROUP BY ALL
