WITH RECURSIVE r(lo, hi, n) AS (
  SELECT min(id), max(id) + 1, count(*) FROM name_source WHERE id IS NOT NULL
  UNION ALL
  SELECT c.lo, c.hi, (SELECT count(*) FROM name_source s WHERE s.id >= c.lo AND s.id < c.hi)
  FROM r, LATERAL (SELECT r.lo AS lo, (r.lo + r.hi) // 2 AS hi UNION ALL SELECT (r.lo + r.hi) // 2, r.hi) c
  WHERE r.n > 50000 AND r.hi - r.lo > 1
)
SELECT lo AS range_start, hi AS range_end, n AS n_rows FROM r WHERE n > 0 AND (n <= 50000 OR hi - lo <= 1)
