-- Sweep at 2025-06-18: pending bookings past their pick date are cancelled.
WITH t AS (SELECT id, status AS old, CASE WHEN status = 'pending' AND pick_date < DATE '2025-06-18' THEN 'cancelled' ELSE status END AS status FROM movie_bookings)
SELECT id, status, status IS DISTINCT FROM old AS changed FROM t
