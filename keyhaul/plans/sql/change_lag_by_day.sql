WITH d AS (SELECT change_id, any_value(changed_at) AS changed_at, min(received_at) AS received_at
           FROM name_changes GROUP BY change_id)
SELECT CAST(received_at AS DATE) AS day, count(*) AS n_changes,
       avg((epoch_us(received_at) - epoch_us(changed_at)) / 1e6) AS avg_lag_s,
       max((epoch_us(received_at) - epoch_us(changed_at)) / 1e6) AS max_lag_s
FROM d GROUP BY 1
