WITH c AS (SELECT id, count(DISTINCT change_id) AS n FROM name_changes WHERE id IS NOT NULL GROUP BY id),
t AS (SELECT sum(n) AS total FROM c)
SELECT CAST(row_number() OVER (ORDER BY n DESC, id) AS INTEGER) AS rank, id, n AS n_changes,
       CAST(n AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM c, t ORDER BY n DESC, id LIMIT 20
