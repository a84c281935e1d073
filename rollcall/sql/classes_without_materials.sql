SELECT c.class_id, c.course_id, co.title AS course_title, c.title, c.type, c.date
FROM classes c LEFT JOIN courses co ON co.course_id = c.course_id
WHERE NOT EXISTS (SELECT 1 FROM materials m WHERE m.class_id = c.class_id)
