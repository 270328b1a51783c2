-- Accrual for June 2025 at 2025-06-18 12:00: stored penalty raised to the computed one.
WITH r AS (SELECT name, arg_min(penalty_percentage, id) AS rate FROM buildings GROUP BY name),
m AS (SELECT tenant_id, rent_paid FROM monthly_payments WHERE period = DATE '2025-06-01'),
b AS (SELECT t.id AS tenant_id, t.status, greatest(t.monthly_rent - COALESCE(m.rent_paid, 0), 0) AS unpaid, r.rate,
  CASE WHEN date_trunc('month', t.entry_date) = TIMESTAMP '2025-06-01' AND t.entry_date + INTERVAL 5 DAY > TIMESTAMP '2025-06-05'
    THEN t.entry_date + INTERVAL 5 DAY ELSE TIMESTAMP '2025-06-05' END AS due
  FROM tenants t LEFT JOIN m ON m.tenant_id = t.id LEFT JOIN r ON r.name = t.building_name),
p AS (SELECT *, CAST(floor((epoch(least(TIMESTAMP '2025-06-18 12:00:00', TIMESTAMP '2025-06-30 00:00:00')) - epoch(due)) / 86400) AS INTEGER) AS days FROM b),
q AS (SELECT *, CAST(CASE WHEN unpaid > 0 AND rate > 0 AND days > 0 THEN floor(unpaid * rate / 100 * days + 0.5) ELSE 0 END AS DECIMAL(18,2)) AS penalty FROM p),
s AS (SELECT tenant_id, penalties FROM monthly_payments WHERE period = DATE '2025-06-01')
SELECT q.tenant_id, DATE '2025-06-01' AS period, CAST(s.penalties AS DECIMAL(18,2)) AS previous_penalty, q.penalty AS computed_penalty,
  CAST(greatest(COALESCE(s.penalties, 0), q.penalty) AS DECIMAL(18,2)) AS penalty
FROM q LEFT JOIN s ON s.tenant_id = q.tenant_id WHERE q.status = 'active'
