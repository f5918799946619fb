SELECT min(id) AS min_key, max(id) AS max_key FROM name_source
