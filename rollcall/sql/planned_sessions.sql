WITH expected AS (
  SELECT s.student_id, g.group_id, sc.schedule_id
  FROM students s
  JOIN study_groups g ON s.group_id = g.group_id
  JOIN courses co ON co.spec_id = g.spec_id
  JOIN classes c ON c.course_id = co.course_id
  JOIN schedule sc ON sc.class_id = c.class_id)
SELECT student_id, group_id, schedule_id FROM expected
