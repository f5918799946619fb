SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, first_name) AS INTEGER) AS rank, first_name, count(*) AS n_rows
FROM name_source WHERE first_name IS NOT NULL GROUP BY first_name ORDER BY n_rows DESC, first_name LIMIT 20
