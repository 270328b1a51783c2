-- Bookings and amount per stored status.
SELECT status, COUNT(*) AS n, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS total FROM movie_bookings GROUP BY status
