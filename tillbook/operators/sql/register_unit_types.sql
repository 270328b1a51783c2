-- Unit-type registry from the types named on units: trimmed, blanks dropped.
WITH n AS (SELECT regexp_replace(unit_type, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+$', '', 'g') AS name FROM units WHERE unit_type IS NOT NULL),
c AS (SELECT name, COUNT(*) AS n_requests FROM n WHERE name <> '' GROUP BY name)
SELECT name, n_requests, row_number() OVER (ORDER BY name) AS rank FROM c
