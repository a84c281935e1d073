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
  JOIN schedule sc ON sc.class_id = c.class_id),
sess AS (
  SELECT sc.schedule_id, co.course_id FROM schedule sc JOIN classes c ON sc.class_id = c.class_id
  JOIN courses co ON c.course_id = co.course_id WHERE c.tag = 'специальная'),
hours AS (
  SELECT e.student_id, x.course_id, 2 * count(*) AS planned_hours, 2 * count(*) FILTER (WHERE m.presence) AS attended_hours
  FROM expected e JOIN sess x ON x.schedule_id = e.schedule_id
  LEFT JOIN marks m ON m.student_id = e.student_id AND m.schedule_id = e.schedule_id
  GROUP BY e.student_id, x.course_id),
gid AS (SELECT min(group_id) AS g FROM study_groups),
same AS (SELECT group_id FROM study_groups WHERE name = (SELECT name FROM study_groups WHERE group_id = (SELECT g FROM gid)))
SELECT (SELECT g FROM gid) AS group_id, (SELECT name FROM study_groups WHERE group_id = (SELECT g FROM gid)) AS group_name,
       h.student_id, s.full_name AS student_name, h.course_id, co.title AS course_title, h.planned_hours, h.attended_hours
FROM hours h JOIN students s ON s.student_id = h.student_id JOIN courses co ON co.course_id = h.course_id
WHERE s.group_id IN (SELECT group_id FROM same)
