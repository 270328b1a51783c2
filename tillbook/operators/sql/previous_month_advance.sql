-- Advance stored for the calendar month before each stored month, else 0.
SELECT m.tenant_id, m.period, CAST(COALESCE(p.advance_balance, 0) AS DECIMAL(18,2)) AS previous_advance
FROM monthly_payments m LEFT JOIN monthly_payments p ON p.tenant_id = m.tenant_id AND p.period + INTERVAL 1 MONTH = m.period
