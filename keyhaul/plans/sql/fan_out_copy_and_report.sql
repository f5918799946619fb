SELECT 'copy' AS branch, count(*) AS n_rows FROM name_source WHERE id IS NOT NULL
UNION ALL
SELECT 'report' AS branch, count(*) AS n_rows FROM name_source WHERE id IS NOT NULL AND (length(first_name) - length(replace(first_name, 'h', ''))) > 0
