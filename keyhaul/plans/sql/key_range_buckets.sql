WITH o AS (SELECT min(id) AS o FROM name_source),
b AS (SELECT (id - o.o) // 1000000 AS bucket, o.o AS o FROM name_source, o WHERE id IS NOT NULL)
SELECT bucket, o + bucket * 1000000 AS range_start, o + (bucket + 1) * 1000000 AS range_end, count(*) AS n_rows
FROM b GROUP BY bucket, o
