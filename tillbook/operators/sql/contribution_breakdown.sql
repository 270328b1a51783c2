-- Contributions per stored type and status.
SELECT type, status, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS total, COUNT(*) AS n FROM contributions GROUP BY type, status
