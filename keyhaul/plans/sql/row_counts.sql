SELECT 'name_source' AS table_name, count(*) AS n_rows FROM name_source
UNION ALL SELECT 'name_target', count(*) FROM name_target
UNION ALL SELECT 'name_changes', count(*) FROM name_changes
UNION ALL SELECT 'copy_runs', count(*) FROM copy_runs
UNION ALL SELECT 'declared_columns', count(*) FROM declared_columns
