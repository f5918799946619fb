WITH o AS (SELECT min(id) AS o FROM name_source)
SELECT (id - o.o) // 1000000 AS bucket, count(*) AS n_rows, count(*) FILTER (WHERE (length(first_name) - length(replace(first_name, 'h', ''))) > 0) AS n_positive,
       CAST(coalesce(sum((length(first_name) - length(replace(first_name, 'h', '')))), 0) AS BIGINT) AS h_total
FROM name_source, o WHERE id IS NOT NULL GROUP BY 1
