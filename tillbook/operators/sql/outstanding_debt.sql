-- Open debt balance of debts dated 2025-01-01 .. 2025-03-31.
SELECT CAST(COALESCE(SUM(amount - amount_settled), 0) AS DECIMAL(28,2)) AS outstanding FROM debts
WHERE (status IS NULL OR status NOT IN ('settled', 'defaulted'))
  AND CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
