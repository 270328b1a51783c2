-- Opening balance, money in and out and closing balance per payment method and day.
WITH e AS (SELECT payment_method AS m, date, amount AS i, 0 AS r, 0 AS p, 0 AS s FROM income
  UNION ALL SELECT payment_method, date, 0, 0, amount, 0 FROM expenses
  UNION ALL SELECT payment_method, date, 0, 0, 0, CASE WHEN status = 'paid' THEN amount END FROM contributions
  UNION ALL SELECT any_value(method), any_value(date), 0, any_value(coalesce(rent, 0) + coalesce(water, 0) + coalesce(garbage, 0) + coalesce(penalty, 0) + coalesce(deposit, 0)), 0, 0
    FROM rent_payments GROUP BY id),
k AS (SELECT CASE lower(regexp_replace(m, '[^\p{L}\p{N}]', '', 'g')) WHEN 'cash' THEN 'Cash' WHEN 'mpesa' THEN 'M-Pesa' WHEN 'card' THEN 'Card' WHEN 'banktransfer' THEN 'Bank Transfer' END AS account,
  CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS date_key, i, r, p, s FROM e),
g AS (SELECT account, date_key, coalesce(SUM(i), 0) AS shop_income, coalesce(SUM(r), 0) AS rent_income, coalesce(SUM(p), 0) AS paid_out, coalesce(SUM(s), 0) AS saved FROM k GROUP BY ALL),
c AS (SELECT *, SUM(shop_income + rent_income - paid_out - saved) OVER (PARTITION BY account ORDER BY date_key NULLS FIRST) AS closing FROM g)
SELECT account, date_key, coalesce(lag(closing) OVER (PARTITION BY account ORDER BY date_key NULLS FIRST), 0) AS opening, shop_income, rent_income, paid_out, saved, closing FROM c
