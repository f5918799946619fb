WITH RECURSIVE changes AS (
  SELECT DISTINCT id, change_id, changed_at, lower(trim(op, E' \t\n\r\f\v')) AS op, first_name
  FROM name_changes
  WHERE id IS NOT NULL AND lower(trim(op, E' \t\n\r\f\v')) IN ('insert', 'update', 'delete')
), opened AS (
  SELECT id, min(changed_at) AS opened_at FROM changes GROUP BY id
  UNION ALL
  SELECT o.id, min(c.changed_at)
  FROM opened o JOIN changes c ON c.id = o.id AND c.changed_at >= o.opened_at + INTERVAL 60 MINUTE
  GROUP BY o.id
)
SELECT o.id, o.opened_at, count(*) AS n_changes,
       max(struct_pack(a := c.changed_at, b := c.change_id)).b AS change_id,
       arg_max(c.op, struct_pack(a := c.changed_at, b := c.change_id)) AS op,
       -- names may be null, which a plain arg_max would pass over
       arg_max(struct_pack(v := c.first_name), struct_pack(a := c.changed_at, b := c.change_id)).v AS first_name
FROM opened o JOIN changes c
  ON c.id = o.id AND c.changed_at >= o.opened_at AND c.changed_at < o.opened_at + INTERVAL 60 MINUTE
GROUP BY o.id, o.opened_at
