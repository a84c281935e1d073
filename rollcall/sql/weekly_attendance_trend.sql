WITH marks AS (
  SELECT student_id, schedule_id, presence FROM (
    SELECT student_id, schedule_id, presence,
           row_number() OVER (PARTITION BY student_id, schedule_id
                              ORDER BY recorded_at, CASE WHEN presence THEN 0 WHEN NOT presence THEN 1 ELSE 2 END) AS rn
    FROM attendances) WHERE rn = 1),
expected AS (
  SELECT g.spec_id, CAST(date_trunc('week', sc.start_time) AS DATE) AS week_start, s.student_id, sc.schedule_id
  FROM students s
  JOIN study_groups g ON s.group_id = g.group_id
  JOIN courses co ON co.spec_id = g.spec_id
  JOIN classes c ON c.course_id = co.course_id
  JOIN schedule sc ON sc.class_id = c.class_id
  WHERE sc.start_time IS NOT NULL),
per AS (
  SELECT e.spec_id, e.week_start, count(*) AS planned, count(*) FILTER (WHERE m.presence) AS attended
  FROM expected e LEFT JOIN marks m ON m.student_id = e.student_id AND m.schedule_id = e.schedule_id
  GROUP BY e.spec_id, e.week_start)
SELECT spec_id, week_start, planned, attended, round_even(100.0 * attended / planned, 2) AS attendance_percent
FROM per
