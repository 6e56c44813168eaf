SELECT * EXCLUDE (cells, is_sound), count(*) AS n_copies FROM judged_gap WHERE is_sound GROUP BY ALL
