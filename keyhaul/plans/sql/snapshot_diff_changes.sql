WITH s AS (SELECT id, first_name FROM name_source WHERE id BETWEEN -2147483648 AND 2147483647 AND (first_name IS NULL OR length(first_name) <= 1000)),
t AS (SELECT CAST(id AS BIGINT) AS id, count(*) AS n, max(first_name) AS mx FROM name_target WHERE id IS NOT NULL GROUP BY 1),
d AS (SELECT coalesce(s.id, t.id) AS id,
             CASE WHEN t.id IS NULL THEN 'insert' WHEN s.id IS NULL THEN 'delete'
                  WHEN t.n = 1 AND s.first_name IS NOT DISTINCT FROM t.mx THEN NULL ELSE 'update' END AS op,
             CASE WHEN s.id IS NOT NULL THEN s.first_name END AS first_name
      FROM s FULL JOIN t ON s.id = t.id)
SELECT id, op, first_name FROM d WHERE op IS NOT NULL
