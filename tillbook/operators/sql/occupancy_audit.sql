-- Contradictions between tenancies, active tenants and occupied flags, one query per finding.
WITH t AS (SELECT y.id, y.unit_id, y.tenant_id, u.id IS NOT NULL AS known, u.building_id, a.id IS NOT NULL AS active,
  lower(regexp_replace(b.name, '^\s+|\s+$', '', 'g')) AS home, lower(regexp_replace(a.building_name, '^\s+|\s+$', '', 'g')) AS listed
  FROM tenancies y LEFT JOIN units u ON u.id = y.unit_id LEFT JOIN buildings b ON b.id = u.building_id LEFT JOIN tenants a ON a.id = y.tenant_id AND a.status = 'active'),
live AS (SELECT * FROM t WHERE known AND active)
SELECT 'UNKNOWN_UNIT' AS finding, id, building_id FROM t WHERE NOT known
UNION ALL SELECT 'TENANT_GONE', id, building_id FROM t WHERE NOT active
UNION ALL SELECT 'OTHER_BUILDING', id, building_id FROM live WHERE home IS DISTINCT FROM listed
UNION ALL SELECT 'SHARED', unit_id, any_value(building_id) FROM live GROUP BY unit_id HAVING COUNT(DISTINCT tenant_id) > 1
UNION ALL SELECT 'MARKED_VACANT', id, building_id FROM units WHERE is_occupied IS NOT TRUE AND id IN (SELECT unit_id FROM live)
UNION ALL SELECT 'MARKED_OCCUPIED', id, building_id FROM units WHERE is_occupied AND id NOT IN (SELECT unit_id FROM live)
UNION ALL SELECT 'NO_UNIT', id, NULL FROM tenants WHERE status = 'active' AND id NOT IN (SELECT tenant_id FROM live)
