SELECT 'name_source' AS table_name, 'id' AS column_name, count(*) AS n_rows, count(*) - count(id) AS n_null,
       count(DISTINCT id) AS n_distinct, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length
FROM name_source
UNION ALL
SELECT 'name_source', 'first_name', count(*), count(*) - count(first_name), count(DISTINCT first_name),
       CAST(min(length(first_name)) AS INTEGER), CAST(max(length(first_name)) AS INTEGER) FROM name_source
UNION ALL
SELECT 'name_target', 'id', count(*), count(*) - count(id), count(DISTINCT id), NULL, NULL FROM name_target
UNION ALL
SELECT 'name_target', 'first_name', count(*), count(*) - count(first_name), count(DISTINCT first_name),
       CAST(min(length(first_name)) AS INTEGER), CAST(max(length(first_name)) AS INTEGER) FROM name_target
