SELECT job, count(*) AS n_runs,
       count(*) FILTER (WHERE lower(trim(status)) = 'done') AS n_done,
       count(*) FILTER (WHERE lower(trim(status)) = 'failed') AS n_failed,
       count(*) FILTER (WHERE lower(trim(status)) = 'running') AS n_stopped,
       CAST(coalesce(sum(rows_written), 0) AS BIGINT) AS rows_written,
       max(high_key) FILTER (WHERE lower(trim(status)) = 'done') AS high_key
FROM copy_runs GROUP BY job
