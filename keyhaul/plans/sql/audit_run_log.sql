SELECT r.run_id, r.rows_written,
       CASE WHEN r.threshold IS NULL OR r.high_key IS NULL THEN NULL ELSE count(s.id) FILTER (s.fits) END AS rows_expected,
       CASE WHEN r.threshold IS NULL OR r.high_key IS NULL THEN NULL ELSE count(s.id) FILTER (NOT s.fits) END AS rows_unfit,
       r.rows_written - CASE WHEN r.threshold IS NULL OR r.high_key IS NULL THEN NULL
                             ELSE count(s.id) FILTER (s.fits) END AS difference
FROM copy_runs r
LEFT JOIN (SELECT id, id BETWEEN -2147483648 AND 2147483647 AND (first_name IS NULL OR length(first_name) <= 1000) AS fits
           FROM name_source) s ON s.id > r.threshold AND s.id <= r.high_key
WHERE r.job = 'copy_after_key' AND lower(trim(r.status)) = 'done'
GROUP BY r.run_id, r.rows_written, r.threshold, r.high_key
