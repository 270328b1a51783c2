-- Income and expenses per month, as recorded by its end and as they stand now.
WITH e AS (SELECT date, created_at, amount AS i, 0 AS x FROM income UNION ALL SELECT date, created_at, 0, amount FROM expenses),
m AS (SELECT date_trunc('month', TRY_CAST(substr(date, 1, 10) AS DATE))::DATE AS month_key, created_at, i, x FROM e WHERE regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
f AS (SELECT *, coalesce(created_at::TIMESTAMP + INTERVAL 3 HOURS >= month_key + INTERVAL 1 MONTH, false) AS late FROM m WHERE month_key IS NOT NULL),
g AS (SELECT month_key, coalesce(SUM(i) FILTER (NOT late), 0) AS income_at_close, coalesce(SUM(i), 0) AS income, coalesce(SUM(x) FILTER (NOT late), 0) AS expenses_at_close,
  coalesce(SUM(x), 0) AS expenses, COUNT(*) FILTER (late) AS n_late FROM f GROUP BY month_key)
SELECT month_key, income_at_close, income, expenses_at_close, expenses, (income - expenses) - (income_at_close - expenses_at_close) AS profit_change, n_late FROM g
