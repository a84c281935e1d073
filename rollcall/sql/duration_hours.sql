SELECT s.student_id, co.course_id, sum(c.duration // 60) AS planned_hours
FROM students s JOIN study_groups g ON s.group_id = g.group_id JOIN courses co ON co.spec_id = g.spec_id
JOIN classes c ON c.course_id = co.course_id
WHERE c.type = 'Лекция' AND c.tag = 'специальная'
GROUP BY s.student_id, co.course_id
