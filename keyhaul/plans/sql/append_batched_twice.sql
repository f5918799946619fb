SELECT id, first_name FROM name_source UNION ALL SELECT id, first_name FROM name_source
