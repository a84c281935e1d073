SELECT s.student_id, c.class_id, c.course_id, c.type, c.tag, c.duration
FROM students s JOIN study_groups g ON s.group_id = g.group_id
JOIN courses co ON co.spec_id = g.spec_id JOIN classes c ON c.course_id = co.course_id
