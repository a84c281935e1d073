-- Postings: per token and material, occurrences and the text's token count.
WITH docs AS (
  SELECT material_id, class_id, regexp_extract_all(lower(content), '[\p{L}\p{M}\p{Nd}]+') AS toks
  FROM materials WHERE content IS NOT NULL)
SELECT tok AS token, material_id, class_id, count(*) AS tf, any_value(dl) AS doc_len
FROM (SELECT material_id, class_id, len(toks) AS dl, unnest(toks) AS tok FROM docs)
GROUP BY tok, material_id, class_id
