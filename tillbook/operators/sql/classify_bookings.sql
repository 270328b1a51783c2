-- Initial booking status from the pick date at 2025-06-18.
SELECT id, pick_date, CASE WHEN pick_date < DATE '2025-06-18' THEN 'cancelled'
  WHEN pick_date = DATE '2025-06-18' THEN 'active' WHEN pick_date > DATE '2025-06-18' THEN 'pending' END AS initial_status
FROM movie_bookings
