-- June 2025 profitability: whole-number income, expenses, net and savings rate.
WITH v AS (SELECT
  COALESCE((SELECT SUM(amount) FROM income WHERE amount IS NOT NULL AND CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'), 0) AS i,
  COALESCE((SELECT SUM(amount) FROM expenses WHERE amount IS NOT NULL AND CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'), 0) AS e)
SELECT CAST(floor(i + 0.5) AS BIGINT) AS income, CAST(floor(e + 0.5) AS BIGINT) AS expenses,
  CAST(floor(i - e + 0.5) AS BIGINT) AS net_profit,
  CAST(CASE WHEN i = 0 THEN 0 ELSE round(CAST(100 * (i - e) AS DECIMAL(38,10)) / i, 1) END AS DECIMAL(10,1)) AS savings_rate
FROM v
