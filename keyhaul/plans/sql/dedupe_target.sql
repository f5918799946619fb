SELECT DISTINCT id, first_name FROM name_target
