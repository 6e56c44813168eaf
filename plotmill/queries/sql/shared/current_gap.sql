SELECT DISTINCT *
FROM typed_gap
WHERE primarykey IS NOT NULL
QUALIFY packet_id = max(packet_id) OVER (PARTITION BY primarykey)
