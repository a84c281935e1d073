WITH marks AS (
  SELECT student_id, schedule_id, presence FROM (
    SELECT student_id, schedule_id, presence,
           row_number() OVER (PARTITION BY student_id, schedule_id
                              ORDER BY recorded_at,
                                       CASE WHEN presence THEN 0 WHEN NOT presence THEN 1 ELSE 2 END,
                                       date NULLS LAST) AS rn
    FROM attendances) WHERE rn = 1),
expected AS (
  SELECT s.student_id, g.group_id, sc.schedule_id
  FROM students s
  JOIN study_groups g ON s.group_id = g.group_id
  JOIN courses co ON co.spec_id = g.spec_id
  JOIN classes c ON c.course_id = co.course_id
  JOIN schedule sc ON sc.class_id = c.class_id)
SELECT m.student_id, count(*) AS off_sessions FROM marks m
WHERE m.presence AND m.student_id IN (SELECT student_id FROM students) AND m.schedule_id IN (SELECT schedule_id FROM schedule)
  AND NOT EXISTS (SELECT 1 FROM expected e WHERE e.student_id = m.student_id AND e.schedule_id = m.schedule_id)
GROUP BY m.student_id
