SELECT time_bucket(INTERVAL 10 MINUTE, changed_at) AS window_start, id, count(DISTINCT change_id) AS n_changes
FROM name_changes WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT change_id) >= 20
