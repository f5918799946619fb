SELECT id, CAST((length(first_name) - length(replace(first_name, 'h', ''))) AS BIGINT) AS letter_count FROM name_source
