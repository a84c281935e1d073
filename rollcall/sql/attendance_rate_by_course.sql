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
SELECT co.course_id, co.title AS course_title, count(*) AS planned, count(*) FILTER (WHERE m.presence) AS attended,
       round_even(100.0 * count(*) FILTER (WHERE m.presence) / count(*), 2) AS attendance_percent
FROM expected e JOIN schedule sc ON sc.schedule_id = e.schedule_id JOIN classes c ON c.class_id = sc.class_id
JOIN courses co ON co.course_id = c.course_id
LEFT JOIN marks m ON m.student_id = e.student_id AND m.schedule_id = e.schedule_id
GROUP BY co.course_id, co.title
