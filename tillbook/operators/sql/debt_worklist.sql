-- Every debt with balance and recorder, ranked defaulted, pending, partial, settled, other.
SELECT d.id, d.customer_name, d.amount, d.amount_settled, CAST(d.amount - d.amount_settled AS DECIMAL(18,2)) AS balance,
  d.status, d.income_category, d.date, u.username AS recorder,
  row_number() OVER (ORDER BY CASE d.status WHEN 'defaulted' THEN 0 WHEN 'pending' THEN 1 WHEN 'partial' THEN 2
    WHEN 'settled' THEN 3 ELSE 4 END, d.date DESC NULLS LAST, d.id) AS rank
FROM debts d LEFT JOIN app_users u ON u.id = d.recorded_by
