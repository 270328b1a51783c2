-- Validation of every contributions row, with its day and month keys.
SELECT *, CASE
  WHEN recorded_by IS NULL OR recorded_by = '' THEN 'UNAUTHORIZED'
  WHEN amount IS NULL OR amount = 0 OR type IS NULL OR type = '' OR payment_method IS NULL OR payment_method = ''
    OR date IS NULL OR date = '' THEN 'MISSING_FIELDS'
  WHEN amount < 0 THEN 'INVALID_AMOUNT'
  WHEN type NOT IN ('weekly_group', 'cooperative_bank', 'caritas_bank', 'custom') THEN 'INVALID_TYPE'
  WHEN payment_method NOT IN ('Cash', 'M-Pesa', 'Card', 'Bank Transfer') THEN 'INVALID_PAYMENT_METHOD'
  WHEN (CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END) IS NULL THEN 'INVALID_DATE' END AS error_code,
  CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS date_key, CAST(date_trunc('month', CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END) AS DATE) AS month_key
FROM contributions
