WITH marks AS (
  SELECT student_id, schedule_id, presence FROM (
    SELECT student_id, schedule_id, presence,
           row_number() OVER (PARTITION BY student_id, schedule_id
                              ORDER BY recorded_at, CASE WHEN presence THEN 0 WHEN NOT presence THEN 1 ELSE 2 END) AS rn
    FROM attendances) WHERE rn = 1),
expected AS (
  SELECT s.student_id, sc.schedule_id, sc.class_id
  FROM students s
  JOIN study_groups g ON s.group_id = g.group_id
  JOIN courses co ON co.spec_id = g.spec_id
  JOIN classes c ON c.course_id = co.course_id
  JOIN schedule sc ON sc.class_id = c.class_id),
pairs AS (SELECT e.*, m.presence FROM expected e LEFT JOIN marks m USING (student_id, schedule_id)),
tokens AS (
  SELECT DISTINCT class_id, unnest(regexp_extract_all(lower(content), '[\p{L}\p{M}\p{Nd}]+')) AS token FROM materials)
SELECT token, count(DISTINCT schedule_id) AS sessions, count(*) AS planned, count(*) FILTER (WHERE presence) AS attended,
       100.0 * count(*) FILTER (WHERE presence) / count(*) AS attendance_percent
FROM tokens JOIN pairs USING (class_id)
GROUP BY token
