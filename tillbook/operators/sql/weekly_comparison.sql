-- Six Monday-Sunday weeks ending with the week of 2025-06-18.
WITH w AS (SELECT 'W' || CAST(i + 1 AS VARCHAR) AS week, DATE '2025-05-12' + CAST(7 * i AS INTEGER) AS s,
             DATE '2025-05-12' + CAST(7 * i + 6 AS INTEGER) AS e FROM range(6) t(i)),
i AS (SELECT CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS d, amount FROM income WHERE amount IS NOT NULL),
x AS (SELECT CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS d, amount FROM expenses WHERE amount IS NOT NULL)
SELECT week, s AS start_date, e AS end_date,
  CAST(COALESCE((SELECT SUM(amount) FROM i WHERE d BETWEEN s AND e), 0) AS DECIMAL(28,2)) AS income,
  CAST(COALESCE((SELECT SUM(amount) FROM x WHERE d BETWEEN s AND e), 0) AS DECIMAL(28,2)) AS expenses
FROM w
