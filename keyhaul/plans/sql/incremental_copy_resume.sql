WITH wm AS (SELECT max(high_key) AS w FROM copy_runs
            WHERE job IN ('copy_all', 'copy_after_key') AND lower(trim(status)) = 'done')
SELECT CAST(id AS INTEGER) AS id, first_name FROM name_source, wm WHERE (wm.w IS NULL OR id > wm.w) AND id BETWEEN -2147483648 AND 2147483647 AND (first_name IS NULL OR length(first_name) <= 1000)
