-- Daily earnings by service line: one row per day with a valid ledger row.
WITH e AS (
  SELECT 'income' AS kind, CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS d, category, amount FROM income WHERE amount IS NOT NULL
  UNION ALL
  SELECT 'expenses', CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END, category, amount FROM expenses WHERE amount IS NOT NULL
)
SELECT d AS date_key,
  CAST(COALESCE(SUM(amount) FILTER (kind = 'income' AND category = 'PS Gaming'), 0) AS DECIMAL(28,2)) AS ps_gaming,
  CAST(COALESCE(SUM(amount) FILTER (kind = 'income' AND category = 'Cyber Services'), 0) AS DECIMAL(28,2)) AS cyber_services,
  CAST(COALESCE(SUM(amount) FILTER (kind = 'income' AND category = 'Movie Rentals'), 0) AS DECIMAL(28,2)) AS movie_rentals,
  CAST(COALESCE(SUM(amount) FILTER (kind = 'income' AND category = 'other'), 0) AS DECIMAL(28,2)) AS other_income,
  CAST(COALESCE(SUM(amount) FILTER (kind = 'income'), 0) AS DECIMAL(28,2)) AS total_income,
  CAST(COALESCE(SUM(amount) FILTER (kind = 'expenses'), 0) AS DECIMAL(28,2)) AS total_expenses,
  CAST(COALESCE(SUM(amount) FILTER (kind = 'income'), 0) - COALESCE(SUM(amount) FILTER (kind = 'expenses'), 0) AS DECIMAL(28,2)) AS net_total
FROM e WHERE d IS NOT NULL GROUP BY d
