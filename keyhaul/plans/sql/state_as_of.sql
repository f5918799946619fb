WITH v AS (SELECT DISTINCT change_id, id, lower(trim(op)) AS op, first_name, changed_at FROM name_changes WHERE id IS NOT NULL AND lower(trim(op)) IN ('insert', 'update', 'delete')),
w AS (SELECT * FROM v WHERE changed_at <= TIMESTAMP '2026-02-15 00:00:00'
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT id, first_name FROM w WHERE op <> 'delete'
