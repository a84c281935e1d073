WITH marks AS (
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
  JOIN schedule sc ON sc.class_id = c.class_id),
listings AS (
  SELECT u.university_id, i.ipos, d.dpos, d.dep.department_id AS department_id, d.dep.name AS name
  FROM org_documents u,
       LATERAL (SELECT unnest(u.institutes) AS inst, generate_subscripts(u.institutes, 1) AS ipos) i,
       LATERAL (SELECT unnest(i.inst.departments) AS dep, generate_subscripts(i.inst.departments, 1) AS dpos) d),
dept_names AS (
  SELECT department_id, arg_max(name, (university_id, ipos, dpos)) AS department_name
  FROM listings WHERE department_id IS NOT NULL GROUP BY department_id),
per AS (
  SELECT sp.dept_id, count(*) AS planned, count(*) FILTER (WHERE m.presence) AS attended
  FROM expected e JOIN study_groups g ON g.group_id = e.group_id JOIN specialties sp ON sp.spec_id = g.spec_id
  LEFT JOIN marks m ON m.student_id = e.student_id AND m.schedule_id = e.schedule_id
  WHERE sp.dept_id IS NOT NULL GROUP BY sp.dept_id)
SELECT p.dept_id, CASE WHEN dn.department_id IS NULL THEN '' ELSE dn.department_name END AS department,
       p.planned, p.attended, round_even(100.0 * p.attended / p.planned, 2) AS attendance_percent
FROM per p LEFT JOIN dept_names dn ON dn.department_id = p.dept_id
