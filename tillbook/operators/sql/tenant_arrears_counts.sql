-- Active tenants and active tenants with a positive balance in any stored month.
SELECT COUNT(DISTINCT id) AS active_tenants,
  COUNT(DISTINCT id) FILTER (id IN (SELECT tenant_id FROM monthly_payments WHERE balance_due > 0)) AS tenants_in_arrears
FROM tenants WHERE status = 'active'
