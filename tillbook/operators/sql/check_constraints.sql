-- Key, not-null, positive-amount and recorder violations of the ledger and debt tables.
WITH t AS (
  SELECT 'income' AS tn, id, amount, date, payment_method, recorded_by FROM income
  UNION ALL SELECT 'expenses', id, amount, date, payment_method, recorded_by FROM expenses
  UNION ALL SELECT 'contributions', id, amount, date, payment_method, recorded_by FROM contributions
  UNION ALL SELECT 'debts', id, amount, date, payment_method, recorded_by FROM debts)
SELECT tn AS table_name, 'DUPLICATE_ID' AS check_name, id AS row_id, COUNT(*) AS n_rows FROM t GROUP BY tn, id HAVING COUNT(*) > 1
UNION ALL SELECT DISTINCT tn, 'NULL_AMOUNT', id, 1 FROM t WHERE amount IS NULL
UNION ALL SELECT DISTINCT tn, 'NULL_DATE', id, 1 FROM t WHERE date IS NULL
UNION ALL SELECT DISTINCT tn, 'NULL_METHOD', id, 1 FROM t WHERE payment_method IS NULL
UNION ALL SELECT DISTINCT tn, 'NULL_RECORDER', id, 1 FROM t WHERE recorded_by IS NULL
UNION ALL SELECT DISTINCT tn, 'NON_POSITIVE_AMOUNT', id, 1 FROM t WHERE amount <= 0
UNION ALL SELECT DISTINCT tn, 'UNKNOWN_RECORDER', id, 1 FROM t WHERE recorded_by IS NOT NULL AND recorded_by NOT IN (SELECT id FROM app_users)
