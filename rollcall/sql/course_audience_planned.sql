WITH expected AS (
  SELECT s.student_id, g.group_id, sc.schedule_id
  FROM students s
  JOIN study_groups g ON s.group_id = g.group_id
  JOIN courses co ON co.spec_id = g.spec_id
  JOIN classes c ON c.course_id = co.course_id
  JOIN schedule sc ON sc.class_id = c.class_id),
cls AS (
  SELECT co.title AS course_title, c.title AS class_title, c.tag, c.type, c.date, c.duration, c.requirements
  FROM classes c JOIN courses co ON c.course_id = co.course_id
  WHERE co.title ILIKE '%основы%' ESCAPE '\'),
taken AS (
  SELECT DISTINCT sc.schedule_id, sc.title, sc.start_time
  FROM schedule sc
  JOIN classes c ON sc.class_id = c.class_id
  JOIN courses co ON c.course_id = co.course_id
  JOIN study_groups g ON g.spec_id = co.spec_id),
cnt AS (
  SELECT t.title, t.start_time, count(DISTINCT e.student_id) AS n
  FROM taken t JOIN expected e ON e.schedule_id = t.schedule_id GROUP BY t.title, t.start_time)
SELECT c.course_title, c.class_title, c.tag, c.type, strftime(c.date, '%Y-%m-%d') AS date, c.duration, c.requirements,
       coalesce(n, 0) AS student_count_planned
FROM cls c LEFT JOIN cnt ON cnt.title = c.class_title AND cnt.start_time = c.date
