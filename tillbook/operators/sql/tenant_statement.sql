-- Each tenant's June 2025 payments, newest first, with a count.
WITH pay AS (SELECT DISTINCT * FROM rent_payments WHERE period = DATE '2025-06-01')
SELECT tenant_id, id, period, date, timestamp, rent, water, garbage, penalty, deposit, method,
  COUNT(*) OVER (PARTITION BY tenant_id) AS n_payments,
  CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY timestamp DESC NULLS LAST, id) AS INTEGER) AS rank
FROM pay
