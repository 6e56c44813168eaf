SELECT
    primarykey,
    plotid,
    datevisited,
    lag(primarykey) OVER in_order AS previous_key,
    (datevisited - lag(datevisited) OVER in_order)::INTEGER AS days_between,
    totalfoliarcover - lag(totalfoliarcover) OVER in_order AS foliar_change,
    baresoilcover - lag(baresoilcover) OVER in_order AS bare_change
FROM settled_visits JOIN settled_indicators USING (primarykey)
WHERE plotid IS NOT NULL AND datevisited IS NOT NULL
WINDOW in_order AS (PARTITION BY plotid ORDER BY datevisited, primarykey)
QUALIFY previous_key IS NOT NULL
