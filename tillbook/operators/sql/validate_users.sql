-- Staff registrations: required fields, first complete registration per username wins.
WITH o AS (SELECT *, (username IS NULL OR username = '' OR mobile IS NULL OR mobile = '') AS miss FROM app_users),
f AS (SELECT username, arg_min(id, (created_at IS NULL, created_at, id)) AS first_id FROM o WHERE NOT miss GROUP BY username)
SELECT o.id, CASE WHEN miss THEN 'MISSING_FIELDS' WHEN f.first_id IS NOT NULL AND f.first_id <> o.id THEN 'USERNAME_TAKEN' END AS error_code,
  CASE WHEN role IS NULL OR role = '' THEN 'user' ELSE role END AS role
FROM o LEFT JOIN f ON o.username = f.username
