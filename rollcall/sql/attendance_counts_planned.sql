-- Per student: planned selected sessions and attended ones.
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
  LIMIT 1000),
selected AS (
  SELECT * FROM schedule
  WHERE start_time BETWEEN DATE '2023-09-01' AND DATE '2023-10-16'
    AND class_id IN (SELECT class_id FROM hits WHERE class_id IS NOT NULL)),
marks AS (
  SELECT student_id, schedule_id, presence FROM (
    SELECT student_id, schedule_id, presence,
           row_number() OVER (PARTITION BY student_id, schedule_id
                              ORDER BY recorded_at,
                                       CASE WHEN presence THEN 0 WHEN NOT presence THEN 1 ELSE 2 END,
                                       date NULLS LAST) AS rn
    FROM attendances) WHERE rn = 1),
expected AS (
  SELECT s.student_id, g.group_id, sc.schedule_id
  FROM students s
  JOIN study_groups g ON s.group_id = g.group_id
  JOIN courses co ON co.spec_id = g.spec_id
  JOIN classes c ON c.course_id = co.course_id
  JOIN schedule sc ON sc.class_id = c.class_id)
SELECT e.student_id, count(*) FILTER (WHERE m.presence) AS attended, count(*) AS total
FROM expected e JOIN selected s ON e.schedule_id = s.schedule_id
LEFT JOIN marks m ON m.student_id = e.student_id AND m.schedule_id = e.schedule_id
GROUP BY e.student_id
