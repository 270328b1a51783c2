-- Ten active or pending bookings with the earliest pick dates.
WITH r AS (SELECT *, row_number() OVER (ORDER BY pick_date ASC NULLS FIRST, id) AS rn FROM movie_bookings WHERE status IN ('active', 'pending'))
SELECT CAST(rn AS INTEGER) AS rank, id, customer_name, title, pick_date, status, amount FROM r WHERE rn <= 10
