-- Occupancy per building; units of unknown buildings are ignored.
WITH c AS (SELECT building_id, COUNT(*) AS total, COUNT(*) FILTER (is_occupied) AS occ FROM units GROUP BY building_id)
SELECT b.id AS building_id, b.name, CAST(COALESCE(c.total, 0) AS BIGINT) AS total_units, CAST(COALESCE(c.occ, 0) AS BIGINT) AS occupied_units,
  CAST(CASE WHEN COALESCE(c.total, 0) = 0 THEN 0
    ELSE round(CAST((c.total - c.occ) * 100 AS DECIMAL(20,4)) / c.total, 1) END AS DECIMAL(5,1)) AS vacancy_pct,
  b.wifi_installed, CAST(COALESCE(b.penalty_percentage, 0) AS DECIMAL(9,4)) AS penalty_rate
FROM buildings b LEFT JOIN c ON c.building_id = b.id
