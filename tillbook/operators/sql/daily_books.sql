-- Booked, repeated and rejected entries per day; a repeat has an equal entry at most a minute older.
WITH e AS (SELECT 'income' AS ledger, id, amount, category AS label, description, payment_method, recorded_by, date, created_at, '' AS status, CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS date_key,
    coalesce(recorded_by, '') <> '' AND amount > 0 AND category IN ('PS Gaming', 'Cyber Services', 'Movie Rentals', 'other')
      AND payment_method IN ('Cash', 'M-Pesa', 'Card', 'Bank Transfer') AND (CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END) IS NOT NULL AS ok FROM income
  UNION ALL SELECT 'expenses' AS ledger, id, amount, category AS label, description, payment_method, recorded_by, date, created_at, '' AS status, CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS date_key,
    coalesce(recorded_by, '') <> '' AND amount > 0 AND category IN ('Stock Purchase', 'Electricity', 'Internet', 'Rent', 'Salary', 'Equipment', 'Maintenance', 'Other')
      AND payment_method IN ('Cash', 'M-Pesa', 'Card', 'Bank Transfer') AND (CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END) IS NOT NULL AS ok FROM expenses
  UNION ALL SELECT 'contributions' AS ledger, id, amount, type AS label, description, payment_method, recorded_by, date, created_at, status, CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS date_key,
    coalesce(recorded_by, '') <> '' AND amount > 0 AND type IN ('weekly_group', 'cooperative_bank', 'caritas_bank', 'custom')
      AND payment_method IN ('Cash', 'M-Pesa', 'Card', 'Bank Transfer') AND (CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END) IS NOT NULL AS ok FROM contributions),
r AS (SELECT DISTINCT a.ledger, a.id FROM e a JOIN e b ON a.ok AND b.ok AND a.ledger = b.ledger AND a.id <> b.id AND a.date = b.date AND a.amount = b.amount
  AND a.label = b.label AND a.payment_method = b.payment_method AND a.recorded_by = b.recorded_by
  AND a.description IS NOT DISTINCT FROM b.description AND a.status IS NOT DISTINCT FROM b.status
  WHERE (b.created_at < a.created_at AND b.created_at >= a.created_at - INTERVAL 60 SECONDS) OR (b.created_at = a.created_at AND b.id < a.id)),
s AS (SELECT e.*, coalesce(e.ok, false) AS accepted, r.id IS NOT NULL AS again FROM e LEFT JOIN r ON r.ledger = e.ledger AND r.id = e.id),
g AS (SELECT date_key, coalesce(SUM(amount) FILTER (accepted AND NOT again AND ledger = 'income'), 0) AS income,
  coalesce(SUM(amount) FILTER (accepted AND NOT again AND ledger = 'expenses'), 0) AS expenses,
  coalesce(SUM(amount) FILTER (accepted AND NOT again AND ledger = 'contributions' AND status = 'paid'), 0) AS contributions,
  COUNT(*) FILTER (accepted AND NOT again) AS n_booked, COUNT(*) FILTER (again) AS n_repeats, COUNT(*) FILTER (NOT accepted) AS n_rejected FROM s GROUP BY date_key)
SELECT date_key, income, expenses, contributions, income - contributions - expenses AS savings, n_booked, n_repeats, n_rejected FROM g
