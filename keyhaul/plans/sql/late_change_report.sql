WITH d AS (SELECT change_id, any_value(id) AS id, any_value(changed_at) AS changed_at, min(received_at) AS received_at
           FROM name_changes GROUP BY change_id HAVING any_value(id) IS NOT NULL),
p AS (SELECT a.change_id, max(b.changed_at) AS prior
      FROM d a JOIN d b ON a.id = b.id AND b.received_at < a.received_at GROUP BY a.change_id)
SELECT a.change_id, a.id, a.changed_at, a.received_at, epoch_us(p.prior) - epoch_us(a.changed_at) AS lateness_us
FROM d a JOIN p USING (change_id) WHERE p.prior > a.changed_at
