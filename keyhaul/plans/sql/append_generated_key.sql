SELECT count(*) AS n_rows, count(*) AS n_ids FROM name_source
