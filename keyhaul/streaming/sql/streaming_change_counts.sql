SELECT date_trunc('hour', changed_at) AS window_start, date_trunc('hour', changed_at) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT change_id) AS n_changes
FROM name_changes GROUP BY 1, 2
