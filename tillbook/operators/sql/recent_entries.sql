-- Five latest entries of each ledger with their day key.
WITH u AS (
  SELECT 'income' AS ledger, id, amount, category, date FROM income
  UNION ALL SELECT 'expenses', id, amount, category, date FROM expenses),
r AS (SELECT *, row_number() OVER (PARTITION BY ledger ORDER BY date DESC NULLS LAST, id) AS rn FROM u)
SELECT ledger, CAST(rn AS INTEGER) AS rank, id, amount, category, date, CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS date_key
FROM r WHERE rn <= 5
