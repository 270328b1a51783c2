-- Debts and bookings per normalised customer phone.
WITH r AS (SELECT regexp_replace(customer_phone, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+', '', 'g') AS phone, customer_name, 1 AS d, 0 AS b, amount AS issued, amount_settled AS settled,
    CASE WHEN status IS NULL OR status NOT IN ('settled', 'defaulted') THEN amount - amount_settled END AS open_balance,
    CASE WHEN status = 'defaulted' THEN amount END AS defaulted, NULL AS booked FROM debts
  UNION ALL SELECT regexp_replace(customer_phone, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+', '', 'g'), customer_name, 0, 1, NULL, NULL, NULL, NULL, CASE WHEN status IS DISTINCT FROM 'cancelled' THEN amount END FROM movie_bookings)
SELECT CASE WHEN phone = '' THEN NULL WHEN phone LIKE '0%' THEN '+254' || substr(phone, 2) WHEN phone LIKE '+%' THEN phone ELSE '+' || phone END AS phone,
  MAX(customer_name) AS customer_name, SUM(d)::BIGINT AS n_debts, coalesce(SUM(issued), 0) AS issued, coalesce(SUM(settled), 0) AS settled,
  coalesce(SUM(open_balance), 0) AS open_balance, coalesce(SUM(defaulted), 0) AS defaulted, SUM(b)::BIGINT AS n_bookings, coalesce(SUM(booked), 0) AS booked
FROM r GROUP BY 1
