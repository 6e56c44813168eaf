SELECT
    projectkey,
    count(*) AS n_visits,
    avg(totalfoliarcover) AS mean_reported,
    avg(measured) AS mean_measured,
    avg(abs(totalfoliarcover - measured)) AS mean_abs_diff
FROM settled_indicators
JOIN (SELECT primarykey, 100 * avg(is_foliar::INTEGER) AS measured FROM current_pins GROUP BY ALL)
    USING (primarykey)
LEFT JOIN packets USING (packet_id)
WHERE totalfoliarcover IS NOT NULL
GROUP BY projectkey
