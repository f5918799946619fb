WITH changes AS (
  SELECT DISTINCT id, change_id, changed_at FROM name_changes WHERE id IS NOT NULL
), moments AS (
  SELECT id, changed_at, count(*) AS n FROM changes GROUP BY id, changed_at
), counted AS (
  SELECT id, changed_at AS silent_since,
         CAST(sum(n) OVER (PARTITION BY id ORDER BY changed_at RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS BIGINT) AS n_changes,
         lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at) AS following
  FROM moments
)
SELECT id, silent_since, n_changes
FROM counted
WHERE n_changes >= 3 AND (following IS NULL OR following > silent_since + INTERVAL 6 HOUR)
  AND silent_since + INTERVAL 6 HOUR < (SELECT max(changed_at) FROM name_changes)
