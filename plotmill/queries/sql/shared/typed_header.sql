SELECT * EXCLUDE (cells, is_sound) FROM judged_header
