WITH r AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS rn, count(*) OVER () AS n FROM name_source WHERE id IS NOT NULL)
SELECT CAST(((rn + 1) * 16 + n - 1) // n - 1 AS INTEGER) AS range_no, min(id) AS first_key, max(id) AS last_key,
       count(*) AS n_rows
FROM r GROUP BY 1
