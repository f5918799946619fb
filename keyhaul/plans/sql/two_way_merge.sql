WITH c AS (
  SELECT DISTINCT change_id, id, lower(trim(op)) AS op, first_name, changed_at FROM name_changes
  WHERE id IS NOT NULL AND lower(trim(op)) IN ('insert', 'update', 'delete')
), f AS (
  SELECT id, op <> 'delete' AS present, CASE WHEN op <> 'delete' THEN first_name END AS name FROM c
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
), t AS (
  SELECT id, count(*) AS n_names, any_value(first_name) AS name
  FROM (SELECT DISTINCT id, first_name FROM name_target WHERE id IS NOT NULL) GROUP BY id
), ids AS (
  SELECT id FROM name_source UNION SELECT id FROM t UNION SELECT id FROM f
), sides AS (
  SELECT i.id, s.id IS NOT NULL AS s_present, s.first_name AS s_name, f.id IS NOT NULL AS has_feed, f.present AS f_present, f.name AS f_name,
         coalesce(t.n_names, 0) > 1 OR s.id IS NOT NULL <> (t.id IS NOT NULL) OR s.first_name IS DISTINCT FROM t.name AS by_source,
         f.id IS NOT NULL AND (coalesce(t.n_names, 0) > 1 OR f.present <> (t.id IS NOT NULL) OR f.name IS DISTINCT FROM t.name) AS by_feed
  FROM ids i LEFT JOIN name_source s ON s.id = i.id LEFT JOIN t ON t.id = i.id LEFT JOIN f ON f.id = i.id
), judged AS (
  SELECT *, CASE WHEN NOT by_feed THEN 'source' WHEN NOT by_source THEN 'feed'
                 WHEN s_present = f_present AND s_name IS NOT DISTINCT FROM f_name THEN 'both' ELSE 'conflict' END AS outcome
  FROM sides WHERE by_source OR by_feed
)
SELECT id, outcome,
       CASE outcome WHEN 'conflict' THEN NULL WHEN 'feed' THEN f_present ELSE s_present END AS is_present,
       CASE outcome WHEN 'conflict' THEN NULL WHEN 'feed' THEN f_name ELSE s_name END AS first_name
FROM judged
