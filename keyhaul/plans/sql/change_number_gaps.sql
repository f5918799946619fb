WITH d AS (SELECT DISTINCT change_id AS id FROM name_changes WHERE change_id IS NOT NULL),
n AS (SELECT id, lead(id) OVER (ORDER BY id) AS nx FROM d)
SELECT id + 1 AS gap_start, nx - 1 AS gap_end, nx - id - 1 AS n_missing FROM n WHERE nx > id + 1
