-- Staff users without session columns, newest first.
SELECT id, username, mobile, role, status, created_at, row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS rank
FROM app_users
