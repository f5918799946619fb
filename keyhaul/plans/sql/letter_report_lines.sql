SELECT CAST((length(first_name) - length(replace(first_name, 'h', ''))) AS VARCHAR) AS value FROM name_source WHERE (length(first_name) - length(replace(first_name, 'h', ''))) > 0
