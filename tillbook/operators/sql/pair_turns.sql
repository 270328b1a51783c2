-- Messages paired by position into user and assistant halves.
WITH p AS (SELECT conv_id, COALESCE(text, '') AS t, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, text NULLS FIRST) AS pos
  FROM conversations WHERE role IS DISTINCT FROM 'system'),
g AS (SELECT conv_id, CAST((pos + 1) // 2 AS INTEGER) AS pair_no, max(t) FILTER (pos % 2 = 1) AS user_text,
  COALESCE(max(t) FILTER (pos % 2 = 0), '') AS assistant_text FROM p GROUP BY 1, 2)
SELECT *, CAST(max(pair_no) OVER (PARTITION BY conv_id) AS INTEGER) AS n_pairs FROM g
