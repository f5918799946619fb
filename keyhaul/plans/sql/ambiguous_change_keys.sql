WITH v AS (SELECT DISTINCT change_id, id, lower(trim(op)) AS op, first_name, changed_at FROM name_changes WHERE id IS NOT NULL AND lower(trim(op)) IN ('insert', 'update', 'delete')),
m AS (SELECT id, max(changed_at) AS mx FROM v GROUP BY id)
SELECT v.id, m.mx AS last_changed_at, count(DISTINCT v.change_id) AS n_changes
FROM v JOIN m ON v.id = m.id AND v.changed_at = m.mx
GROUP BY v.id, m.mx HAVING count(DISTINCT v.change_id) >= 2
