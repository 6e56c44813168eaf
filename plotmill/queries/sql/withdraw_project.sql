WITH project AS (
    SELECT projectkey FROM packets WHERE projectkey IS NOT NULL
    GROUP BY projectkey ORDER BY count(*) DESC, projectkey LIMIT 1
),
marked AS (
    SELECT *, packet_id IN (SELECT packet_id FROM packets JOIN project USING (projectkey)) AS withdrawn
    FROM staged_keys
),
lost AS (
    SELECT primarykey FROM marked WHERE table_name = 'dataHeader' AND primarykey IS NOT NULL
    GROUP BY primarykey HAVING bool_and(withdrawn)
)
SELECT
    table_name,
    (SELECT projectkey FROM project) AS projectkey,
    count(*) AS rows_before,
    count(*) FILTER (withdrawn) AS rows_withdrawn,
    count(lost.primarykey) FILTER (NOT withdrawn) AS rows_cascaded,
    rows_before - rows_withdrawn - rows_cascaded AS rows_after
FROM marked LEFT JOIN lost ON lost.primarykey = marked.primarykey
GROUP BY table_name
