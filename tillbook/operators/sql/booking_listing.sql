-- Bookings after the 2025-06-18 sweep, newest booking first.
SELECT id, customer_name, title, type, pick_date, amount,
  CASE WHEN status = 'pending' AND pick_date < DATE '2025-06-18' THEN 'cancelled' ELSE status END AS status, booked_at,
  row_number() OVER (ORDER BY booked_at DESC NULLS LAST, id) AS rank
FROM movie_bookings
