SELECT DISTINCT c.class_id, g.group_id
FROM classes c JOIN courses co ON c.course_id = co.course_id JOIN study_groups g ON g.spec_id = co.spec_id
