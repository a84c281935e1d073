WITH tokens AS (
  SELECT DISTINCT material_id, class_id, unnest(regexp_extract_all(lower(content), '[\p{L}\p{M}\p{Nd}]+')) AS token FROM materials),
own AS (
  SELECT DISTINCT co.course_id, t.token, t.material_id
  FROM tokens t JOIN classes c ON c.class_id = t.class_id JOIN courses co ON co.course_id = c.course_id),
hits AS (SELECT token, count(DISTINCT material_id) AS hits FROM tokens GROUP BY token),
sizes AS (SELECT course_id, count(DISTINCT material_id) AS materials FROM own GROUP BY course_id)
SELECT course_id, token, count(*) AS found, any_value(hits) AS hits, 2.0::DOUBLE * count(*) / (any_value(hits) + any_value(materials)) AS score
FROM own JOIN hits USING (token) JOIN sizes USING (course_id)
GROUP BY course_id, token
QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY score DESC, found DESC, token) <= 10
