-- Stored phone numbers in international form.
WITH s AS (
  SELECT 'debts' AS source, id AS row_id, customer_phone AS phone FROM debts
  UNION ALL SELECT 'tenants', id, mobile FROM tenants
  UNION ALL SELECT 'app_users', id, mobile FROM app_users
  UNION ALL SELECT 'movie_bookings', id, customer_phone FROM movie_bookings)
SELECT source, row_id, phone, CASE WHEN regexp_replace(phone, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+', '', 'g') LIKE '0%' THEN '+254' || substr(regexp_replace(phone, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+', '', 'g'), 2)
    WHEN regexp_replace(phone, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+', '', 'g') LIKE '+%' THEN regexp_replace(phone, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+', '', 'g')
    ELSE '+' || regexp_replace(phone, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+', '', 'g') END AS normalized FROM s WHERE phone IS NOT NULL AND phone <> ''
