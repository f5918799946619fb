WITH f AS (SELECT job, lower(trim(status)) AS status, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS d
           FROM copy_runs WHERE finished_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY job, status ORDER BY d) AS rn,
             count(*) OVER (PARTITION BY job, status) AS n FROM f)
SELECT job, status, count(*) AS n_runs, avg(d) AS avg_s, max(d) AS max_s,
       max(CASE WHEN rn = CAST(ceil(n / 2.0) AS BIGINT) THEN d END) AS median_s
FROM r GROUP BY job, status
