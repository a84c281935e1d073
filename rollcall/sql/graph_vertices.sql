WITH taken AS (
  SELECT DISTINCT sc.schedule_id, sc.title, sc.start_time, c.duration, co.course_id, co.title AS course_title, c.tag
  FROM schedule sc JOIN classes c ON sc.class_id = c.class_id JOIN courses co ON c.course_id = co.course_id
  JOIN study_groups g ON g.spec_id = co.spec_id)
SELECT 'Group' AS label, group_id AS id, name, NULL::DATE AS date, NULL::INT AS duration, NULL::BIGINT AS course_id,
       NULL::VARCHAR AS course_title, NULL::VARCHAR AS tag FROM study_groups
UNION ALL
SELECT 'Student', student_id, full_name, NULL, NULL, NULL, NULL, NULL FROM students
WHERE group_id IN (SELECT group_id FROM study_groups)
UNION ALL
SELECT 'Schedule', schedule_id, title, start_time, duration, course_id, course_title, tag FROM taken
