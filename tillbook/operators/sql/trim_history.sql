-- The 30 most recent messages of each conversation (system prompts left out).
WITH r AS (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC NULLS LAST, text DESC NULLS LAST) AS rn
  FROM conversations WHERE role IS DISTINCT FROM 'system')
SELECT conv_id, turn, role, text FROM r WHERE rn <= 30
