SELECT * FROM dictionary_fields QUALIFY edition = max(edition) OVER ()
