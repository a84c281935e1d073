-- The 1,000 best BM25 materials for 'введение'.
WITH docs AS (
  SELECT material_id, class_id, regexp_extract_all(lower(content), '[\p{L}\p{M}\p{Nd}]+') AS toks
  FROM materials WHERE content IS NOT NULL),
stats AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM docs),
tf AS (
  SELECT material_id, class_id, dl, tok, count(*) AS tf
  FROM (SELECT material_id, class_id, len(toks) AS dl, unnest(toks) AS tok FROM docs)
  WHERE tok IN ('введение')
  GROUP BY material_id, class_id, dl, tok),
nt AS (SELECT tok, count(*) AS n_t FROM tf GROUP BY tok),
scores AS (
  SELECT material_id, class_id,
         sum(ln(1 + (n - n_t + 0.5) / (n_t + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
  FROM tf JOIN nt USING (tok), stats
  GROUP BY material_id, class_id),
hits AS (
  SELECT material_id, class_id, score FROM scores
  ORDER BY score DESC, material_id
  LIMIT 1000)
SELECT material_id, class_id, score FROM hits
