SELECT id,
       CASE WHEN id NOT BETWEEN -2147483648 AND 2147483647 THEN 'id' ELSE 'first_name' END AS column_name,
       CASE WHEN id NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range' ELSE 'too_long' END AS reason
FROM name_source WHERE id NOT BETWEEN -2147483648 AND 2147483647 OR length(first_name) > 1000
