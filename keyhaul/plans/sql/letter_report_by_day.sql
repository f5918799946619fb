WITH c AS (
  SELECT id, change_id, lower(trim(op)) AS op, first_name, changed_at, CAST(min(received_at) AS DATE) AS arrived FROM name_changes
  WHERE id BETWEEN -2147483648 AND 2147483647 AND lower(trim(op)) IN ('insert', 'update', 'delete')
    AND (first_name IS NULL OR length(first_name) <= 1000)
  GROUP BY ALL
), days AS (
  SELECT DISTINCT CAST(received_at AS DATE) AS day FROM name_changes
), w AS (
  SELECT d.day, c.id, c.op, c.first_name FROM days d JOIN c ON c.arrived <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, c.id ORDER BY c.changed_at DESC, c.change_id DESC) = 1
), target AS (
  SELECT day, first_name FROM w WHERE op <> 'delete'
  UNION ALL
  SELECT d.day, t.first_name FROM days d CROSS JOIN name_target t LEFT JOIN w ON w.day = d.day AND w.id = t.id WHERE w.id IS NULL
)
SELECT d.day, count(t.day) AS n_rows, count(CASE WHEN contains(t.first_name, 'h') THEN 1 END) AS n_positive,
       CAST(coalesce(sum(length(t.first_name) - length(replace(t.first_name, 'h', ''))), 0) AS BIGINT) AS h_total
FROM days d LEFT JOIN target t ON t.day = d.day
GROUP BY d.day
