-- All-time totals per ledger and stored category, ranked largest first.
WITH t AS (
  SELECT 'income' AS ledger, category, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS total FROM income GROUP BY category
  UNION ALL
  SELECT 'expenses', category, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) FROM expenses GROUP BY category)
SELECT ledger, category, total,
  CAST(row_number() OVER (PARTITION BY ledger ORDER BY total DESC, category ASC NULLS LAST) AS INTEGER) AS rank
FROM t
