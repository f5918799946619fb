WITH s AS (SELECT id, first_name FROM name_source WHERE id IS NOT NULL),
t AS (SELECT CAST(id AS BIGINT) AS id, count(*) AS n, max(first_name) AS mx FROM name_target WHERE id IS NOT NULL GROUP BY 1),
d AS (SELECT coalesce(s.id, t.id) AS id,
             CASE WHEN t.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra' WHEN t.n > 1 THEN 'repeated'
                  WHEN s.first_name IS DISTINCT FROM t.mx THEN 'changed' END AS status,
             coalesce(t.n, 0) AS n_target
      FROM s FULL JOIN t ON s.id = t.id)
SELECT id, status, n_target FROM d WHERE status IS NOT NULL
