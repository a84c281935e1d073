SELECT c.class_id, c.course_id, co.title AS course_title, c.title, c.type, c.tag, c.date, c.duration, c.requirements
FROM classes c JOIN courses co ON c.course_id = co.course_id
