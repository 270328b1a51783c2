-- Income, expenses and profit for the day, week, month and year of 2025-06-18.
WITH p(period, s, e) AS (VALUES ('today', DATE '2025-06-18', DATE '2025-06-18'),
  ('week', DATE '2025-06-16', DATE '2025-06-22'), ('month', DATE '2025-06-01', DATE '2025-06-30'),
  ('year', DATE '2025-01-01', DATE '2025-12-31')),
i AS (SELECT CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS d, amount FROM income WHERE amount IS NOT NULL),
x AS (SELECT CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS d, amount FROM expenses WHERE amount IS NOT NULL)
SELECT period, s AS start_date, e AS end_date,
  CAST(COALESCE((SELECT SUM(amount) FROM i WHERE d BETWEEN s AND e), 0) AS DECIMAL(28,2)) AS income,
  CAST(COALESCE((SELECT SUM(amount) FROM x WHERE d BETWEEN s AND e), 0) AS DECIMAL(28,2)) AS expenses,
  CAST(COALESCE((SELECT SUM(amount) FROM i WHERE d BETWEEN s AND e), 0) - COALESCE((SELECT SUM(amount) FROM x WHERE d BETWEEN s AND e), 0) AS DECIMAL(28,2)) AS profit
FROM p
