-- Income rows of known recorders with the username, newest date first.
SELECT i.id, i.amount, i.category AS label, i.description, i.payment_method, i.date, u.username,
  row_number() OVER (ORDER BY i.date DESC NULLS LAST, i.id) AS rank
FROM income i JOIN app_users u ON u.id = i.recorded_by
