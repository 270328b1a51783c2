-- 30-day cash flow merged with open debt per day, ending 2025-06-18.
WITH e AS (
  SELECT 'income' AS kind, CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS d, amount FROM income WHERE amount IS NOT NULL
  UNION ALL SELECT 'expenses', CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END, amount FROM expenses WHERE amount IS NOT NULL
  UNION ALL SELECT 'debt', CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END, amount - amount_settled FROM debts WHERE status IS NULL OR status NOT IN ('settled', 'defaulted'))
SELECT d AS date_key, strftime(d, '%d %b') AS label,
  CAST(COALESCE(SUM(amount) FILTER (kind = 'income'), 0) AS DECIMAL(28,2)) AS income,
  CAST(COALESCE(SUM(amount) FILTER (kind = 'expenses'), 0) AS DECIMAL(28,2)) AS expenses,
  CAST(COALESCE(SUM(amount) FILTER (kind = 'debt'), 0) AS DECIMAL(28,2)) AS debt
FROM e WHERE d BETWEEN DATE '2025-05-20' AND DATE '2025-06-18' GROUP BY d
