WITH v AS (SELECT DISTINCT change_id, id, lower(trim(op)) AS op, first_name, changed_at FROM name_changes WHERE id IS NOT NULL AND lower(trim(op)) IN ('insert', 'update', 'delete'))
SELECT id, change_id, op, first_name, changed_at FROM v
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
