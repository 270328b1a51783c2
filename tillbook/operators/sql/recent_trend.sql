-- Daily income and expenses from 2025-06-12 onward, future days included.
WITH e AS (
  SELECT 'income' AS kind, CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS d, amount FROM income WHERE amount IS NOT NULL
  UNION ALL SELECT 'expenses', CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END, amount FROM expenses WHERE amount IS NOT NULL)
SELECT d AS date_key,
  CAST(COALESCE(SUM(amount) FILTER (kind = 'income'), 0) AS DECIMAL(28,2)) AS income,
  CAST(COALESCE(SUM(amount) FILTER (kind = 'expenses'), 0) AS DECIMAL(28,2)) AS expenses
FROM e WHERE d >= DATE '2025-06-12' GROUP BY d
