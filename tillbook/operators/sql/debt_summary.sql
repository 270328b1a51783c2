-- Debt totals for debts dated in 2025, all statuses and categories.
SELECT CAST(SUM(amount) AS DECIMAL(28,2)) AS owed, CAST(SUM(amount_settled) AS DECIMAL(28,2)) AS collected,
  CAST(SUM(amount - amount_settled) AS DECIMAL(28,2)) AS outstanding, COUNT(*) AS total_count,
  COUNT(*) FILTER (status = 'pending') AS pending_count, COUNT(*) FILTER (status = 'partial') AS partial_count,
  COUNT(*) FILTER (status = 'settled') AS settled_count, COUNT(*) FILTER (status = 'defaulted') AS defaulted_count
FROM debts WHERE substr(date, 1, 4) = '2025'
