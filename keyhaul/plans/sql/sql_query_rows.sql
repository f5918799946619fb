SELECT lower(trim(c.op)) AS op, count(*) AS n_changes, count(DISTINCT c.id) AS n_keys
FROM name_changes c WHERE c.changed_at >= TIMESTAMP '2026-01-01 00:00:00' GROUP BY lower(trim(c.op))
