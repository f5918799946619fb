WITH wm AS (SELECT max(high_key) AS w FROM copy_runs
            WHERE job IN ('copy_all', 'copy_after_key') AND lower(trim(status)) = 'done'),
p AS (SELECT id, first_name,
             id BETWEEN -2147483648 AND 2147483647 AND (first_name IS NULL OR length(first_name) <= 1000) AS fits
      FROM name_source, wm WHERE id IS NOT NULL AND (wm.w IS NULL OR id > wm.w))
SELECT (SELECT w FROM wm) AS watermark, count(*) AS n_pending, count(*) FILTER (WHERE fits) AS n_fitting,
       count(*) FILTER (WHERE NOT fits) AS n_rejected, min(id) AS first_key, max(id) AS last_key
FROM p
