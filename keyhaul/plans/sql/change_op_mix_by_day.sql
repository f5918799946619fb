SELECT CAST(received_at AS DATE) AS day,
       CASE WHEN lower(trim(op)) IN ('insert', 'update', 'delete') THEN lower(trim(op)) ELSE 'invalid' END AS op,
       count(DISTINCT change_id) AS n_changes
FROM name_changes GROUP BY 1, 2
