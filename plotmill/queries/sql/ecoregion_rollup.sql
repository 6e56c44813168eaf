SELECT
    (4 - bit_count(grouping(na_l1name, na_l2name, us_l3name, us_l4name)))::INTEGER AS depth,
    na_l1name,
    na_l2name,
    us_l3name,
    us_l4name,
    count(*) AS n_visits,
    avg(totalfoliarcover) AS mean_foliar,
    avg(baresoilcover) AS mean_bare
FROM visit_regions JOIN settled_indicators USING (primarykey)
WHERE layer = 'ecoregion'
GROUP BY ROLLUP (na_l1name, na_l2name, us_l3name, us_l4name)
