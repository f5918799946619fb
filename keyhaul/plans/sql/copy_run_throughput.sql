SELECT job, count(*) AS n_runs, CAST(coalesce(sum(rows_written), 0) AS BIGINT) AS rows_written,
       sum((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS seconds,
       CAST(coalesce(sum(rows_written), 0) AS DOUBLE) / sum((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS rows_per_s
FROM copy_runs WHERE lower(trim(status)) = 'done' AND finished_at IS NOT NULL GROUP BY job
