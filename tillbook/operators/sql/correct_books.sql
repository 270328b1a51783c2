-- Values that are not allowed, the allowed value meant, and the rows that hold them.
WITH a(t, f, v) AS (VALUES
  ('income', 'category', 'PS Gaming'), ('income', 'category', 'Cyber Services'), ('income', 'category', 'Movie Rentals'), ('income', 'category', 'other'),
  ('income', 'payment_method', 'Cash'), ('income', 'payment_method', 'M-Pesa'), ('income', 'payment_method', 'Card'), ('income', 'payment_method', 'Bank Transfer'),
  ('expenses', 'category', 'Stock Purchase'), ('expenses', 'category', 'Electricity'), ('expenses', 'category', 'Internet'), ('expenses', 'category', 'Rent'), ('expenses', 'category', 'Salary'), ('expenses', 'category', 'Equipment'), ('expenses', 'category', 'Maintenance'), ('expenses', 'category', 'Other'),
  ('expenses', 'payment_method', 'Cash'), ('expenses', 'payment_method', 'M-Pesa'), ('expenses', 'payment_method', 'Card'), ('expenses', 'payment_method', 'Bank Transfer'),
  ('contributions', 'type', 'weekly_group'), ('contributions', 'type', 'cooperative_bank'), ('contributions', 'type', 'caritas_bank'), ('contributions', 'type', 'custom'),
  ('contributions', 'payment_method', 'Cash'), ('contributions', 'payment_method', 'M-Pesa'), ('contributions', 'payment_method', 'Card'), ('contributions', 'payment_method', 'Bank Transfer'),
  ('contributions', 'status', 'paid'), ('contributions', 'status', 'pending'), ('contributions', 'status', 'overdue'),
  ('debts', 'income_category', 'PS Gaming'), ('debts', 'income_category', 'Cyber Services'), ('debts', 'income_category', 'Movie Rentals'),
  ('debts', 'status', 'defaulted'), ('debts', 'status', 'pending'), ('debts', 'status', 'partial'), ('debts', 'status', 'settled'),
  ('movie_bookings', 'type', 'movie'), ('movie_bookings', 'type', 'series'),
  ('movie_bookings', 'status', 'pending'), ('movie_bookings', 'status', 'active'), ('movie_bookings', 'status', 'delivered'), ('movie_bookings', 'status', 'cancelled')),
e AS (SELECT 'income' AS t, 'category' AS f, category AS v, false AS locked FROM income
  UNION ALL SELECT 'income' AS t, 'payment_method' AS f, payment_method AS v, false AS locked FROM income
  UNION ALL SELECT 'expenses' AS t, 'category' AS f, category AS v, false AS locked FROM expenses
  UNION ALL SELECT 'expenses' AS t, 'payment_method' AS f, payment_method AS v, false AS locked FROM expenses
  UNION ALL SELECT 'contributions' AS t, 'type' AS f, type AS v, false AS locked FROM contributions
  UNION ALL SELECT 'contributions' AS t, 'payment_method' AS f, payment_method AS v, false AS locked FROM contributions
  UNION ALL SELECT 'contributions' AS t, 'status' AS f, status AS v, false AS locked FROM contributions
  UNION ALL SELECT 'debts' AS t, 'income_category' AS f, income_category AS v, coalesce(status, '') = 'defaulted' AS locked FROM debts
  UNION ALL SELECT 'debts' AS t, 'status' AS f, status AS v, coalesce(status, '') = 'defaulted' AS locked FROM debts
  UNION ALL SELECT 'movie_bookings' AS t, 'type' AS f, type AS v, false AS locked FROM movie_bookings
  UNION ALL SELECT 'movie_bookings' AS t, 'status' AS f, status AS v, false AS locked FROM movie_bookings),
g AS (SELECT t, f, v, COUNT(*) AS n, COUNT(*) FILTER (NOT locked) AS free FROM e WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.t = e.t AND a.f = e.f AND a.v = e.v) GROUP BY t, f, v)
SELECT g.t AS table_name, g.f AS field, g.v AS value, a.v AS corrected, n AS n_rows, CASE WHEN a.v IS NULL THEN 0 ELSE free END AS n_changed
FROM g LEFT JOIN a ON a.t = g.t AND a.f = g.f AND lower(regexp_replace(a.v, '[^\p{L}\p{N}]', '', 'g')) = lower(regexp_replace(g.v, '[^\p{L}\p{N}]', '', 'g'))
