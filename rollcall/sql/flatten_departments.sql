SELECT university_id, inst.institute_id AS institute_id, dep.department_id AS department_id,
       dep.name AS name, dep.head AS head, dep.phone AS phone
FROM (SELECT university_id, unnest(institutes) AS inst FROM org_documents),
     LATERAL (SELECT unnest(inst.departments) AS dep)
