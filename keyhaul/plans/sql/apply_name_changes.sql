WITH c AS (SELECT DISTINCT change_id, id, lower(trim(op)) AS op, first_name, changed_at FROM name_changes
           WHERE id IS NOT NULL AND lower(trim(op)) IN ('insert', 'update', 'delete')
             AND id BETWEEN -2147483648 AND 2147483647 AND (first_name IS NULL OR length(first_name) <= 1000)),
w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT id, first_name FROM name_target t WHERE t.id IS NULL OR NOT EXISTS (SELECT 1 FROM w WHERE w.id = t.id)
UNION ALL
SELECT CAST(id AS INTEGER) AS id, first_name FROM w WHERE op <> 'delete'
