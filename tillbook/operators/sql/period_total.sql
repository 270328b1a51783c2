-- Income and expense totals over 2025-01-01 .. 2025-03-31.
SELECT 'income' AS ledger, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS total FROM income
WHERE CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
UNION ALL
SELECT 'expenses', CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) FROM expenses
WHERE CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
