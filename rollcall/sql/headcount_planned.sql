WITH expected AS (
  SELECT s.student_id, g.group_id, sc.schedule_id
  FROM students s
  JOIN study_groups g ON s.group_id = g.group_id
  JOIN courses co ON co.spec_id = g.spec_id
  JOIN classes c ON c.course_id = co.course_id
  JOIN schedule sc ON sc.class_id = c.class_id),
taken AS (
  SELECT DISTINCT sc.schedule_id, sc.title, sc.start_time
  FROM schedule sc
  JOIN classes c ON sc.class_id = c.class_id
  JOIN courses co ON c.course_id = co.course_id
  JOIN study_groups g ON g.spec_id = co.spec_id)
SELECT t.title, t.start_time AS date,
       (SELECT count(DISTINCT e.student_id) FROM expected e JOIN schedule s2 ON e.schedule_id = s2.schedule_id
        WHERE s2.title IS NOT DISTINCT FROM t.title AND s2.start_time IS NOT DISTINCT FROM t.start_time) AS n
FROM (SELECT DISTINCT title, start_time FROM taken) t
