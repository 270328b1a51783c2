-- Debt creation checks with trimmed text and the default payment method.
WITH t AS (SELECT id, regexp_replace(customer_name, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+$', '', 'g') AS name, amount, income_category,
  regexp_replace(customer_phone, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+$', '', 'g') AS phone,
  regexp_replace(description, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+$', '', 'g') AS descr, payment_method FROM debts)
SELECT id, CASE WHEN name IS NULL OR name = '' THEN 'MISSING_FIELDS'
  WHEN amount IS NULL OR amount <= 0 THEN 'INVALID_AMOUNT'
  WHEN income_category IS NULL OR income_category = '' THEN 'MISSING_FIELDS'
  WHEN income_category NOT IN ('PS Gaming', 'Cyber Services', 'Movie Rentals') THEN 'INVALID_CATEGORY' END AS error_code,
  name AS customer_name, phone AS customer_phone, descr AS description, COALESCE(payment_method, 'Cash') AS payment_method
FROM t
