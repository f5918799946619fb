WITH c AS (SELECT DISTINCT change_id, id, lower(trim(op)) AS op, first_name, changed_at FROM name_changes
           WHERE id IS NOT NULL AND lower(trim(op)) IN ('insert', 'update', 'delete')
             AND id BETWEEN -2147483648 AND 2147483647 AND (first_name IS NULL OR length(first_name) <= 1000)),
w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1),
after AS (SELECT CAST(id AS BIGINT) AS id, first_name FROM name_target t
          WHERE t.id IS NULL OR NOT EXISTS (SELECT 1 FROM w WHERE w.id = t.id)
          UNION ALL SELECT id, first_name FROM w WHERE op <> 'delete'),
u AS (SELECT CAST(id AS BIGINT) AS id, first_name, 1 AS b, 0 AS a FROM name_target
      UNION ALL SELECT id, first_name, 0, 1 FROM after),
g AS (SELECT id, first_name, sum(b) AS nb, sum(a) AS na FROM u GROUP BY id, first_name)
SELECT id, first_name, CAST(greatest(nb - na, 0) AS BIGINT) AS n_removed, CAST(greatest(na - nb, 0) AS BIGINT) AS n_added
FROM g WHERE nb <> na
