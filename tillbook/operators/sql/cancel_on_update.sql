-- Every booking updated at 2025-06-18: active or pending ones past their pick date are cancelled.
SELECT id, CASE WHEN status IN ('active', 'pending') AND pick_date < DATE '2025-06-18' THEN 'cancelled' ELSE status END AS status
FROM movie_bookings
