-- Status implied by the amounts; defaulted debts stay defaulted.
WITH t AS (SELECT id, status, CASE WHEN status = 'defaulted' THEN 'defaulted'
  WHEN COALESCE(amount_settled, 0) <= 0 THEN 'pending'
  WHEN COALESCE(amount_settled, 0) >= amount THEN 'settled' ELSE 'partial' END AS derived_status FROM debts)
SELECT id, status, derived_status, derived_status IS DISTINCT FROM status AS changed FROM t
