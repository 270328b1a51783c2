-- Booking checks: required fields, type, positive amount.
SELECT id, CASE
  WHEN customer_name IS NULL OR customer_name = '' OR title IS NULL OR title = '' OR type IS NULL OR type = ''
    OR pick_date IS NULL OR amount IS NULL OR amount = 0 THEN 'MISSING_FIELDS'
  WHEN type NOT IN ('movie', 'series') THEN 'INVALID_TYPE'
  WHEN amount < 0 THEN 'INVALID_AMOUNT' END AS error_code
FROM movie_bookings
