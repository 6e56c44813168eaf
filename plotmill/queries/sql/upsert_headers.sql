WITH best AS (
    SELECT o.*, coalesce(is_early, false) AS early
    FROM header_offers o LEFT JOIN packets USING (packet_id)
    QUALIFY packet_id = max(packet_id) OVER (PARTITION BY primarykey, early)
)
SELECT primarykey, * EXCLUDE (primarykey, visit, early), CASE
    WHEN early THEN 'kept'
    WHEN count(*) OVER same_key = 1 THEN 'inserted'
    WHEN count(DISTINCT visit) OVER same_key = 1 THEN 'unchanged'
    ELSE 'updated'
END AS outcome
FROM best
WINDOW same_key AS (PARTITION BY primarykey)
QUALIFY early = min(early) OVER same_key
