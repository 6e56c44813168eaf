WITH canopy AS (
    SELECT DISTINCT primarykey, reckey, gapstart, gapend
    FROM current_gap
    WHERE rectype = 'C' AND reckey IS NOT NULL AND gapstart < gapend
),
openings AS (
    SELECT DISTINCT primarykey, reckey, gapstart
    FROM canopy g
    WHERE NOT EXISTS (
        SELECT 1 FROM canopy o
        WHERE o.primarykey = g.primarykey AND o.reckey = g.reckey
            AND o.gapstart < g.gapstart AND o.gapend >= g.gapstart
    )
),
joined AS (
    SELECT primarykey, max(gapend)::BIGINT - o.gapstart AS size
    FROM canopy ASOF JOIN openings o USING (primarykey, reckey, gapstart)
    GROUP BY primarykey, reckey, o.gapstart
)
SELECT
    primarykey,
    count(*) AS n_gaps,
    max(size) AS largest_cm,
    coalesce(sum(size) FILTER (size BETWEEN 25 AND 50), 0)::BIGINT AS cm_25_50,
    coalesce(sum(size) FILTER (size BETWEEN 51 AND 100), 0)::BIGINT AS cm_51_100,
    coalesce(sum(size) FILTER (size BETWEEN 101 AND 200), 0)::BIGINT AS cm_101_200,
    coalesce(sum(size) FILTER (size > 200), 0)::BIGINT AS cm_over_200
FROM joined
GROUP BY primarykey
