-- Chat message checks: blank text, missing conversation, over 500 UTF-16 units.
SELECT conv_id, turn, CASE
  WHEN text IS NULL OR regexp_replace(text, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+$', '', 'g') = '' THEN 'EMPTY_MESSAGE'
  WHEN conv_id IS NULL THEN 'MISSING_SESSION'
  WHEN length(text) + length(regexp_replace(text, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 500 THEN 'MESSAGE_TOO_LONG' END AS error_code
FROM conversations WHERE role IS DISTINCT FROM 'system'
