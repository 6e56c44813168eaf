SELECT
    primarykey,
    code AS species,
    count(DISTINCT (reckey, pointnbr)) AS n_hits,
    100 * n_hits / n_pins AS cover_pct,
    (rank() OVER (PARTITION BY primarykey ORDER BY n_hits DESC))::INTEGER AS cover_rank
FROM current_lpi
JOIN (SELECT primarykey, count(*) AS n_pins FROM current_pins GROUP BY ALL) USING (primarykey)
WHERE reckey IS NOT NULL AND pointnbr IS NOT NULL AND code IS NOT NULL
    AND layer IN ('TopCanopy', 'Lower1', 'Lower2', 'Lower3')
GROUP BY primarykey, code, n_pins
