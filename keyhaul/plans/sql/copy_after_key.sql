SELECT CAST(id AS INTEGER) AS id, first_name FROM name_source WHERE id > 299000 AND id BETWEEN -2147483648 AND 2147483647 AND (first_name IS NULL OR length(first_name) <= 1000)
