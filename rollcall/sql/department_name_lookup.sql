WITH listings AS (
  SELECT u.university_id, i.ipos, d.dpos, d.dep.department_id AS department_id, d.dep.name AS name
  FROM org_documents u,
       LATERAL (SELECT unnest(u.institutes) AS inst, generate_subscripts(u.institutes, 1) AS ipos) i,
       LATERAL (SELECT unnest(i.inst.departments) AS dep, generate_subscripts(i.inst.departments, 1) AS dpos) d),
dept_names AS (
  SELECT department_id, arg_max(name, (university_id, ipos, dpos)) AS department_name
  FROM listings WHERE department_id IS NOT NULL GROUP BY department_id)
SELECT sp.spec_id, sp.dept_id, CASE WHEN dn.department_id IS NULL THEN '' ELSE dn.department_name END AS department
FROM specialties sp LEFT JOIN dept_names dn ON dn.department_id = sp.dept_id
