WITH v AS (SELECT DISTINCT change_id, id, lower(trim(op)) AS op, first_name, changed_at FROM name_changes WHERE id IS NOT NULL AND lower(trim(op)) IN ('insert', 'update', 'delete'))
SELECT change_id, id, op FROM v
WHERE op IN ('update', 'delete') AND NOT EXISTS (SELECT 1 FROM name_target t WHERE t.id = v.id)
