WITH g AS (SELECT min(group_id) AS gid FROM students WHERE group_id IS NOT NULL),
sess AS (SELECT sc.schedule_id, c.course_id FROM schedule sc JOIN classes c ON sc.class_id = c.class_id),
co AS (SELECT min(course_id) AS cid FROM sess WHERE course_id IS NOT NULL)
SELECT s.student_id, x.schedule_id
FROM students s, sess x
WHERE s.group_id = (SELECT gid FROM g) AND x.course_id = (SELECT cid FROM co)
