-- Missing pick dates filled from the booking day.
WITH t AS (SELECT id, pick_date, CASE WHEN regexp_full_match(substr(booked_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  THEN TRY_CAST(substr(booked_at, 1, 10) AS DATE) END AS fill FROM movie_bookings)
SELECT id, COALESCE(pick_date, fill) AS pick_date, pick_date IS NULL AND fill IS NOT NULL AS filled FROM t
