WITH c AS (SELECT DISTINCT change_id, id, lower(trim(op)) AS op, first_name, changed_at FROM name_changes
           WHERE id IS NOT NULL AND lower(trim(op)) IN ('insert', 'update', 'delete')
             AND id BETWEEN -2147483648 AND 2147483647 AND (first_name IS NULL OR length(first_name) <= 1000)),
w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1),
t AS (SELECT CAST(id AS BIGINT) AS id, count(*) AS n FROM name_target WHERE id IS NOT NULL GROUP BY 1),
j AS (SELECT w.op, coalesce(t.n, 0) AS n FROM w LEFT JOIN t ON w.id = t.id)
SELECT CASE WHEN op = 'delete' AND n > 0 THEN 'delete' WHEN op = 'delete' THEN 'noop_delete'
            WHEN n > 0 THEN 'replace' ELSE 'insert' END AS action,
       count(*) AS n_keys, CAST(sum(n) AS BIGINT) AS n_target_rows
FROM j GROUP BY 1
