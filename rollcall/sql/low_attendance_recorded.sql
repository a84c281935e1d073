-- Variant ranking over recorded marks: classes with a capped hit and a
-- session in the period; every session of those classes counts.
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
sel_classes AS (SELECT DISTINCT class_id FROM selected),
marks AS (
  SELECT student_id, schedule_id, presence FROM (
    SELECT student_id, schedule_id, presence,
           row_number() OVER (PARTITION BY student_id, schedule_id
                              ORDER BY recorded_at,
                                       CASE WHEN presence THEN 0 WHEN NOT presence THEN 1 ELSE 2 END,
                                       date NULLS LAST) AS rn
    FROM attendances) WHERE rn = 1),
counts AS (
  SELECT m.student_id, count(*) AS total, count(*) FILTER (WHERE m.presence) AS attended
  FROM marks m
  JOIN schedule sc ON sc.schedule_id = m.schedule_id
  JOIN sel_classes c ON c.class_id = sc.class_id
  WHERE m.student_id IN (SELECT student_id FROM students)
  GROUP BY m.student_id),
bottom AS (
  SELECT student_id, attended, total FROM counts
  ORDER BY attended::DOUBLE / total, student_id LIMIT 10),
listings AS (
  SELECT u.university_id, i.ipos, d.dpos, d.dep.department_id AS department_id, d.dep.name AS name
  FROM org_documents u,
       LATERAL (SELECT unnest(u.institutes) AS inst, generate_subscripts(u.institutes, 1) AS ipos) i,
       LATERAL (SELECT unnest(i.inst.departments) AS dep, generate_subscripts(i.inst.departments, 1) AS dpos) d),
dept_names AS (
  SELECT department_id, arg_max(name, (university_id, ipos, dpos)) AS department_name
  FROM listings WHERE department_id IS NOT NULL GROUP BY department_id),
profile AS (
  SELECT s.student_id, s.code, s.full_name, g.name AS grp, sp.name AS specialty,
         CASE WHEN dn.department_id IS NULL THEN '' ELSE dn.department_name END AS department
  FROM students s
  JOIN study_groups g ON s.group_id = g.group_id
  JOIN specialties sp ON g.spec_id = sp.spec_id
  LEFT JOIN dept_names dn ON dn.department_id = sp.dept_id)
SELECT b.student_id,
       CASE WHEN p.student_id IS NULL THEN '' ELSE p.code END AS code,
       CASE WHEN p.student_id IS NULL THEN '' ELSE p.full_name END AS full_name,
       CASE WHEN p.student_id IS NULL THEN '' ELSE p.grp END AS "group",
       CASE WHEN p.student_id IS NULL THEN '' ELSE p.specialty END AS specialty,
       CASE WHEN p.student_id IS NULL THEN '' ELSE p.department END AS department,
       round_even(100.0 * b.attended / b.total, 2) AS attendance_percent,
       (SELECT count(*) FROM sel_classes) AS total_lectures
FROM bottom b LEFT JOIN profile p ON p.student_id = b.student_id
