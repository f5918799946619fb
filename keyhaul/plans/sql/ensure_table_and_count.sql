SELECT count(*) AS n_rows FROM name_target
