-- Money received, paid out and saved per day, recorder and payment method.
WITH e AS (SELECT date, recorded_by, payment_method, amount AS r, 0 AS p, 0 AS s FROM income
  UNION ALL SELECT date, recorded_by, payment_method, 0, amount, 0 FROM expenses
  UNION ALL SELECT date, recorded_by, payment_method, 0, 0, CASE WHEN status = 'paid' THEN amount END FROM contributions),
g AS (SELECT CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS date_key, recorded_by, payment_method, coalesce(SUM(r), 0) AS received, coalesce(SUM(p), 0) AS paid_out,
  coalesce(SUM(s), 0) AS saved, COUNT(*) AS n_entries FROM e GROUP BY ALL)
SELECT date_key, recorded_by, payment_method, username, received, paid_out, saved, received - paid_out - saved AS expected, n_entries
FROM g LEFT JOIN app_users u ON u.id = g.recorded_by
