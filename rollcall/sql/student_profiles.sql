SELECT s.student_id, s.code, s.full_name, g.name AS group_name, sp.name AS specialty, sp.dept_id
FROM students s JOIN study_groups g ON s.group_id = g.group_id JOIN specialties sp ON g.spec_id = sp.spec_id
