WITH early_visits AS (
    SELECT primarykey, longitude_nad83 AS x, latitude_nad83 AS y
    FROM (
        SELECT DISTINCT *
        FROM typed_header
        WHERE primarykey IS NOT NULL AND packet_id IN (SELECT packet_id FROM packets WHERE is_early)
        QUALIFY packet_id = max(packet_id) OVER (PARTITION BY primarykey)
    )
    QUALIFY count(*) OVER (PARTITION BY primarykey) = 1
),
early_regions AS (
    SELECT primarykey, layer, min(polygon_id) AS old_polygon_id
    FROM early_visits JOIN WITHIN(early_visits) USING (x, y)
    GROUP BY ALL
)
SELECT
    primarykey,
    layer,
    old_polygon_id,
    polygon_id AS new_polygon_id,
    CASE WHEN old_polygon_id IS NULL THEN 'added' WHEN polygon_id IS NULL THEN 'removed' ELSE 'moved' END AS outcome
FROM early_regions FULL JOIN visit_regions USING (primarykey, layer)
WHERE old_polygon_id IS DISTINCT FROM polygon_id
