WITH o AS (SELECT min(id) AS o FROM name_source),
r AS (SELECT id, first_name, sum(s) AS s, sum(t) AS t FROM (
        SELECT id, first_name, 1 AS s, 0 AS t FROM name_source WHERE id IS NOT NULL
        UNION ALL SELECT id, first_name, 0, 1 FROM name_target WHERE id IS NOT NULL) u
      GROUP BY id, first_name)
SELECT CAST(floor((id - o.o) / 1000000) AS BIGINT) AS bucket,
       CAST(sum(s) AS BIGINT) AS n_source, CAST(sum(t) AS BIGINT) AS n_target,
       CAST(sum(s - least(s, t)) AS BIGINT) AS n_source_only, CAST(sum(t - least(s, t)) AS BIGINT) AS n_target_only
FROM r, o GROUP BY 1
