SELECT id, first_name, count(*) AS n_copies FROM name_target GROUP BY id, first_name HAVING count(*) >= 2
