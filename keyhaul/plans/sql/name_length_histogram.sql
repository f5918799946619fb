SELECT CAST(length(first_name) AS INTEGER) AS length, count(*) AS n_rows FROM name_source GROUP BY 1
