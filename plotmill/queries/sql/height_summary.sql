SELECT
    primarykey,
    translate(trim(h.growthform, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS growthform,
    count(*) AS n_heights,
    avg(height) AS mean_cm,
    median(height) AS median_cm,
    max(height) AS max_cm,
    first(species ORDER BY height DESC, species NULLS LAST) AS tallest_species
FROM current_height h
WHERE height > 0 AND height < 9999
GROUP BY 1, 2
