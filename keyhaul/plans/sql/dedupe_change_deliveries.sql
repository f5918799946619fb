SELECT DISTINCT change_id, id, op, first_name, changed_at, received_at FROM name_changes
