SELECT change_id, reason FROM (
  SELECT change_id,
         CASE WHEN id IS NULL THEN 'null_id'
              WHEN lower(trim(op)) NOT IN ('insert', 'update', 'delete') THEN 'bad_op'
              WHEN id < -2147483648 OR id > 2147483647 THEN 'id_out_of_range'
              WHEN lower(trim(op)) IN ('insert', 'update') AND length(first_name) > 1000 THEN 'name_too_long'
         END AS reason
  FROM (SELECT DISTINCT * FROM name_changes) d
) r WHERE reason IS NOT NULL
