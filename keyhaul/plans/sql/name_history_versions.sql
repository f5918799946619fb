WITH v AS (SELECT DISTINCT change_id, id, lower(trim(op)) AS op, first_name, changed_at FROM name_changes WHERE id IS NOT NULL AND lower(trim(op)) IN ('insert', 'update', 'delete')),
o AS (SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at, change_id) AS nxt FROM v)
SELECT change_id, id, first_name, changed_at AS valid_from, nxt AS valid_to FROM o WHERE op IN ('insert', 'update')
