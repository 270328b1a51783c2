-- SMS receipt fields for June 2025 payments of active tenants with a phone (message text left out).
WITH pay AS (SELECT DISTINCT * FROM rent_payments WHERE period = DATE '2025-06-01'),
per AS (SELECT tenant_id, SUM(COALESCE(rent, 0)) AS r, SUM(COALESCE(water, 0)) AS w, SUM(COALESCE(garbage, 0)) AS g,
  SUM(COALESCE(penalty, 0)) AS p, arg_max(water_bill, (timestamp, id)) FILTER (water_bill > 0) AS lwb FROM pay GROUP BY tenant_id),
m AS (SELECT * FROM monthly_payments WHERE period = DATE '2025-06-01'),
roll AS (SELECT t.id AS tenant_id, CASE WHEN m.id IS NOT NULL THEN m.balance_due ELSE greatest(t.monthly_rent
    + COALESCE(CASE WHEN m.water_bill <> 0 THEN m.water_bill END, per.lwb, t.water_bill, 0) + COALESCE(t.garbage_bill, 0)
    - COALESCE(per.r, 0) - COALESCE(per.w, 0) - COALESCE(per.g, 0) - COALESCE(per.p, 0), 0) END AS bal
  FROM tenants t LEFT JOIN per ON per.tenant_id = t.id LEFT JOIN m ON m.tenant_id = t.id WHERE t.status = 'active')
SELECT pay.id, pay.tenant_id, CASE WHEN regexp_replace(t.mobile, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+', '', 'g') LIKE '0%' THEN '+254' || substr(regexp_replace(t.mobile, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+', '', 'g'), 2)
    WHEN regexp_replace(t.mobile, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+', '', 'g') LIKE '+%' THEN regexp_replace(t.mobile, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+', '', 'g')
    ELSE '+' || regexp_replace(t.mobile, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+', '', 'g') END AS phone, right(pay.id, 8) AS short_receipt,
  CAST(COALESCE(pay.rent, 0) + COALESCE(pay.water, 0) + COALESCE(pay.garbage, 0) + COALESCE(pay.penalty, 0) + COALESCE(pay.deposit, 0) AS DECIMAL(18,2)) AS amount_paid,
  CAST(COALESCE(roll.bal, 0) AS DECIMAL(18,2)) AS balance_due, COALESCE(roll.bal, 0) <= 0 AS paid_in_full, CAST(6.50 AS DECIMAL(18,2)) AS cost_estimate
FROM pay JOIN tenants t ON t.id = pay.tenant_id AND t.status = 'active' AND t.mobile IS NOT NULL AND t.mobile <> ''
LEFT JOIN roll ON roll.tenant_id = pay.tenant_id
