SELECT *
FROM current_height
JOIN (SELECT primarykey, count(DISTINCT packet_id) - 1 AS n_superseded FROM typed_height GROUP BY ALL)
    USING (primarykey)
