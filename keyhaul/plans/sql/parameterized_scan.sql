SELECT change_id, id, op, first_name, changed_at, received_at FROM name_changes WHERE id > 299000 AND op = 'update'
