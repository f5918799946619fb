SELECT CAST(id AS INTEGER) AS id, first_name, CAST(nullif((length(first_name) - length(replace(first_name, 'h', ''))), 0) AS BIGINT) AS h_count
FROM name_source WHERE id IS NOT NULL AND id BETWEEN -2147483648 AND 2147483647 AND (first_name IS NULL OR length(first_name) <= 1000)
