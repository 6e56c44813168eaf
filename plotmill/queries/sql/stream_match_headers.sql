SELECT packet_id, primarykey, count(has_header) AS n_released, count(*) - count(has_header) AS n_waiting
FROM typed_gap
LEFT JOIN (SELECT DISTINCT packet_id, primarykey, true AS has_header FROM typed_header)
    USING (packet_id, primarykey)
GROUP BY ALL
