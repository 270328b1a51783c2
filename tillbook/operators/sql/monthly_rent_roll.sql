-- Rent roll for June 2025: one line per active tenant.
WITH pay AS (SELECT DISTINCT * FROM rent_payments WHERE period = DATE '2025-06-01'),
per AS (SELECT tenant_id, SUM(COALESCE(rent, 0)) AS r, SUM(COALESCE(water, 0)) AS w, SUM(COALESCE(garbage, 0)) AS g,
  SUM(COALESCE(deposit, 0)) AS d, SUM(COALESCE(penalty, 0)) AS p,
  arg_max(water_bill, (timestamp, id)) FILTER (water_bill > 0) AS lwb,
  list(id ORDER BY timestamp DESC, id DESC) AS pl FROM pay GROUP BY tenant_id),
m AS (SELECT * FROM monthly_payments WHERE period = DATE '2025-06-01'),
j AS (SELECT t.id AS tenant_id, t.building_name, t.house_number, t.monthly_rent,
  COALESCE(CASE WHEN m.water_bill <> 0 THEN m.water_bill END, per.lwb, t.water_bill, 0) AS wb,
  COALESCE(t.garbage_bill, 0) AS gb, m.id IS NOT NULL AS has,
  CASE WHEN m.id IS NOT NULL THEN m.rent_paid ELSE COALESCE(per.r, 0) END AS rp,
  CASE WHEN m.id IS NOT NULL THEN m.water_paid ELSE COALESCE(per.w, 0) END AS wp,
  CASE WHEN m.id IS NOT NULL THEN m.garbage_paid ELSE COALESCE(per.g, 0) END AS gp,
  CASE WHEN m.id IS NOT NULL THEN m.deposit_paid ELSE COALESCE(per.d, 0) END AS dp,
  CASE WHEN m.id IS NOT NULL THEN m.penalties_paid ELSE COALESCE(per.p, 0) END AS pp,
  CASE WHEN m.id IS NOT NULL THEN m.penalties ELSE 0 END AS pen, m.balance_due AS mbal,
  COALESCE(t.tenant_credit, 0) AS adv, COALESCE(per.pl, []) AS payments
  FROM tenants t LEFT JOIN per ON per.tenant_id = t.id LEFT JOIN m ON m.tenant_id = t.id WHERE t.status = 'active')
SELECT tenant_id, building_name, house_number, monthly_rent, CAST(wb AS DECIMAL(18,2)) AS water_bill,
  CAST(gb AS DECIMAL(18,2)) AS garbage_bill, CAST(rp AS DECIMAL(18,2)) AS rent_paid, CAST(wp AS DECIMAL(18,2)) AS water_paid,
  CAST(gp AS DECIMAL(18,2)) AS garbage_paid, CAST(dp AS DECIMAL(18,2)) AS deposit_paid, CAST(pp AS DECIMAL(18,2)) AS penalties_paid,
  CAST(pen AS DECIMAL(18,2)) AS penalties,
  CAST(CASE WHEN has THEN mbal ELSE greatest(monthly_rent + wb + gb - rp - wp - gp - pp, 0) END AS DECIMAL(18,2)) AS balance_due,
  CAST(adv AS DECIMAL(18,2)) AS advance, payments
FROM j
