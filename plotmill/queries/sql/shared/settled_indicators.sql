SELECT * FROM current_indicators QUALIFY count(*) OVER (PARTITION BY primarykey) = 1
