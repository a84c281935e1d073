WITH lat AS (
  SELECT sp.dept_id, date_diff('day', s.start_time, CAST(a.recorded_at AS DATE)) AS days
  FROM attendances a
  JOIN schedule s ON s.schedule_id = a.schedule_id
  JOIN classes c ON c.class_id = s.class_id
  JOIN courses co ON co.course_id = c.course_id
  JOIN specialties sp ON sp.spec_id = co.spec_id
  WHERE s.start_time IS NOT NULL AND sp.dept_id IS NOT NULL),
listings AS (
  SELECT u.university_id, i.ipos, d.dpos, d.dep.department_id AS department_id, d.dep.name AS name
  FROM org_documents u,
       LATERAL (SELECT unnest(u.institutes) AS inst, generate_subscripts(u.institutes, 1) AS ipos) i,
       LATERAL (SELECT unnest(i.inst.departments) AS dep, generate_subscripts(i.inst.departments, 1) AS dpos) d),
dept_names AS (
  SELECT department_id, arg_max(name, (university_id, ipos, dpos)) AS department_name
  FROM listings WHERE department_id IS NOT NULL GROUP BY department_id),
per AS (
  SELECT dept_id, count(*) AS marks,
         quantile_cont(days, 0.25) AS q25_days, quantile_cont(days, 0.5) AS median_days,
         quantile_cont(days, 0.75) AS q75_days, max(days) AS max_days
  FROM lat GROUP BY dept_id)
SELECT p.dept_id, CASE WHEN dn.department_id IS NULL THEN '' ELSE dn.department_name END AS department,
       p.marks, p.q25_days, p.median_days, p.q75_days, p.max_days
FROM per p LEFT JOIN dept_names dn ON dn.department_id = p.dept_id
