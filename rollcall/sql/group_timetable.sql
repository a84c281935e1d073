SELECT sc.schedule_id, g.group_id, sc.title, sc.start_time, c.duration, co.course_id, co.title AS course_title, c.tag
FROM schedule sc JOIN classes c ON sc.class_id = c.class_id JOIN courses co ON c.course_id = co.course_id
JOIN study_groups g ON g.spec_id = co.spec_id
