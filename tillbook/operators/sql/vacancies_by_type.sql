-- Vacant units per known building and exact unit type.
SELECT building_id, unit_type, COUNT(*) AS vacant_units FROM units
WHERE is_occupied = FALSE AND unit_type IS NOT NULL AND building_id IN (SELECT id FROM buildings)
GROUP BY building_id, unit_type
