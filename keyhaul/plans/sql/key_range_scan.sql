SELECT id, first_name FROM name_target WHERE id IS NOT NULL
