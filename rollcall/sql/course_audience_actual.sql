WITH marks AS (
  SELECT student_id, schedule_id, presence FROM (
    SELECT student_id, schedule_id, presence,
           row_number() OVER (PARTITION BY student_id, schedule_id
                              ORDER BY recorded_at,
                                       CASE WHEN presence THEN 0 WHEN NOT presence THEN 1 ELSE 2 END,
                                       date NULLS LAST) AS rn
    FROM attendances) WHERE rn = 1),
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
  SELECT t.title, t.start_time, count(DISTINCT m.student_id) AS n
  FROM taken t JOIN marks m ON m.schedule_id = t.schedule_id
  JOIN students s ON s.student_id = m.student_id JOIN study_groups g ON g.group_id = s.group_id
  WHERE m.presence GROUP BY t.title, t.start_time)
SELECT c.course_title, c.class_title, c.tag, c.type, strftime(c.date, '%Y-%m-%d') AS date, c.duration, c.requirements,
       coalesce(n, 0) AS student_count
FROM cls c LEFT JOIN cnt ON cnt.title = c.class_title AND cnt.start_time = c.date
