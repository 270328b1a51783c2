-- Card rents against the rents of the active tenants living in the units, per building and type.
WITH homes AS (SELECT id, building_id, nullif(regexp_replace(unit_type, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+$', '', 'g'), '') AS unit_type, is_occupied FROM units),
card AS (SELECT building_id, nullif(regexp_replace(unit_type, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+$', '', 'g'), '') AS unit_type, monthly_rent, max_units FROM building_unit_types
  QUALIFY row_number() OVER (PARTITION BY building_id, nullif(regexp_replace(unit_type, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+$', '', 'g'), '') ORDER BY created_at DESC, id DESC) = 1),
keys AS (SELECT building_id, unit_type, SUM(n)::BIGINT AS total_units, SUM(v)::BIGINT AS vacant_units FROM (
  SELECT building_id, unit_type, 1 AS n, CASE WHEN NOT is_occupied THEN 1 ELSE 0 END AS v FROM homes UNION ALL SELECT building_id, unit_type, 0, 0 FROM card) GROUP BY 1, 2),
payers AS (SELECT DISTINCT h.building_id, h.unit_type, t.id, t.monthly_rent FROM tenancies y JOIN homes h ON y.unit_id = h.id
  JOIN tenants t ON t.id = y.tenant_id WHERE t.status = 'active')
SELECT k.building_id, k.unit_type, b.name AS building_name, c.monthly_rent AS card_rent, c.max_units,
  k.total_units,
  k.vacant_units,
  COUNT(p.id) AS n_tenants, coalesce(SUM(p.monthly_rent), 0) AS rent_total, MIN(p.monthly_rent) AS min_rent, MAX(p.monthly_rent) AS max_rent,
  CAST((2 * CAST(SUM(p.monthly_rent) * 100 AS HUGEINT) + COUNT(p.id)) // (2 * nullif(COUNT(p.id), 0)) AS DECIMAL(18,0)) * 0.01 AS avg_rent,
  CASE WHEN c.monthly_rent IS NOT NULL THEN COUNT(*) FILTER (p.monthly_rent < c.monthly_rent) END AS below_card,
  coalesce(SUM(p.monthly_rent), 0) - c.monthly_rent * COUNT(p.id) AS rent_gap
FROM keys k JOIN buildings b ON b.id = k.building_id
LEFT JOIN card c ON c.building_id = k.building_id AND c.unit_type IS NOT DISTINCT FROM k.unit_type
LEFT JOIN payers p ON p.building_id = k.building_id AND p.unit_type IS NOT DISTINCT FROM k.unit_type
GROUP BY k.building_id, k.unit_type, b.name, c.monthly_rent, c.max_units, k.total_units, k.vacant_units
