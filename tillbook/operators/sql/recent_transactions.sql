-- Ten latest rows of both ledgers by date text.
WITH u AS (
  SELECT 'income' AS type, id, amount, category, description, date FROM income
  UNION ALL SELECT 'expense', id, amount, category, description, date FROM expenses),
r AS (SELECT *, row_number() OVER (ORDER BY date DESC NULLS LAST, type, id) AS rn FROM u)
SELECT CAST(rn AS INTEGER) AS rank, type, id, amount, category, COALESCE(description, '—') AS description, date
FROM r WHERE rn <= 10
