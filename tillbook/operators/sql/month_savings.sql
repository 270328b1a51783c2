-- Savings figures for the whole calendar month of 2025-06-18, as whole numbers.
WITH i AS (SELECT CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS d, amount FROM income WHERE amount IS NOT NULL),
x AS (SELECT CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS d, amount FROM expenses WHERE amount IS NOT NULL),
c AS (SELECT CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS d, amount FROM contributions WHERE amount IS NOT NULL AND status = 'paid'),
b AS (SELECT CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS d, amount - amount_settled AS amount FROM debts WHERE status IS NULL OR status NOT IN ('settled', 'defaulted')),
t AS (SELECT DATE '2025-06-01' AS s, DATE '2025-06-30' AS e),
v AS (SELECT s, e,
  COALESCE((SELECT SUM(amount) FROM i WHERE d BETWEEN s AND e), 0) AS ea,
  COALESCE((SELECT SUM(amount) FROM c WHERE d BETWEEN s AND e), 0) AS co,
  COALESCE((SELECT SUM(amount) FROM x WHERE d BETWEEN s AND e), 0) AS ex,
  COALESCE((SELECT SUM(amount) FROM b WHERE d BETWEEN s AND e), 0) AS de FROM t)
SELECT s AS start_date, e AS end_date,
  CAST(floor(ea + 0.5) AS BIGINT) AS earnings, CAST(floor(co + 0.5) AS BIGINT) AS contributions,
  CAST(floor(ex + 0.5) AS BIGINT) AS expenses, CAST(floor(de + 0.5) AS BIGINT) AS debt,
  CAST(floor(ea - co - ex + 0.5) AS BIGINT) AS savings
FROM v
