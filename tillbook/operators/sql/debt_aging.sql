-- Open debt at 2025-06-18 by age bucket and income category.
WITH a AS (SELECT income_category, amount - amount_settled AS bal, date_diff('day', CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END, DATE '2025-06-18') AS age
  FROM debts WHERE (CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END) IS NOT NULL AND (status IS NULL OR status NOT IN ('settled', 'defaulted')))
SELECT CASE WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
  ELSE 'over 90' END AS bucket, income_category AS category, COUNT(*) AS n_debts,
  CAST(COALESCE(SUM(bal), 0) AS DECIMAL(28,2)) AS open_balance, CAST(max(age) AS INTEGER) AS oldest_days
FROM a GROUP BY 1, 2
