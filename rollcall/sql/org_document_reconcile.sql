WITH listings AS (
  SELECT u.university_id, i.ipos, d.dpos, d.dep.department_id AS department_id, d.dep.name AS name
  FROM org_documents u,
       LATERAL (SELECT unnest(u.institutes) AS inst, generate_subscripts(u.institutes, 1) AS ipos) i,
       LATERAL (SELECT unnest(i.inst.departments) AS dep, generate_subscripts(i.inst.departments, 1) AS dpos) d),
per AS (
  SELECT department_id AS dept_id, count(*) AS n, any_value(institute_id) AS inst, any_value(name) AS name
  FROM (SELECT l.*, i.institute_id FROM listings l
        JOIN (SELECT u.university_id, i2.ipos, i2.inst.institute_id AS institute_id
              FROM org_documents u, LATERAL (SELECT unnest(u.institutes) AS inst, generate_subscripts(u.institutes, 1) AS ipos) i2) i
        ON i.university_id = l.university_id AND i.ipos = l.ipos)
  WHERE department_id IS NOT NULL GROUP BY department_id),
j AS (
  SELECT coalesce(d.dept_id, p.dept_id) AS dept_id,
         CASE WHEN p.dept_id IS NULL THEN 'missing'
              WHEN d.dept_id IS NULL THEN 'extra'
              WHEN p.n > 1 THEN 'repeated'
              WHEN p.inst IS DISTINCT FROM d.institute_id THEN 'moved'
              WHEN p.name IS DISTINCT FROM d.name THEN 'renamed' END AS status
  FROM departments d FULL JOIN per p ON p.dept_id = d.dept_id)
SELECT dept_id, status FROM j WHERE status IS NOT NULL
