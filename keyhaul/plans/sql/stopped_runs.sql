SELECT r.run_id, r.job, r.started_at, r.threshold,
       (SELECT max(d.high_key) FROM copy_runs d
        WHERE d.job IN ('copy_all', 'copy_after_key') AND lower(trim(d.status)) = 'done'
          AND d.started_at < r.started_at) AS restart_key
FROM copy_runs r WHERE lower(trim(r.status)) = 'running' OR r.finished_at IS NULL
