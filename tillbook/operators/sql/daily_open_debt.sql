-- Open debt per debt day, 2025-05-20 .. 2025-06-18.
SELECT CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS date_key, CAST(COALESCE(SUM(amount - amount_settled), 0) AS DECIMAL(28,2)) AS debt
FROM debts WHERE (status IS NULL OR status NOT IN ('settled', 'defaulted'))
  AND CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END BETWEEN DATE '2025-05-20' AND DATE '2025-06-18'
GROUP BY 1
