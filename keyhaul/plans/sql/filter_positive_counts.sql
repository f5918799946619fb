SELECT id, first_name, CAST((length(first_name) - length(replace(first_name, 'h', ''))) AS BIGINT) AS h_count FROM name_source WHERE (length(first_name) - length(replace(first_name, 'h', ''))) > 0
