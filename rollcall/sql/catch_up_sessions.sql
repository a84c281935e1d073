WITH marks AS (
  SELECT student_id, schedule_id, presence FROM (
    SELECT student_id, schedule_id, presence,
           row_number() OVER (PARTITION BY student_id, schedule_id
                              ORDER BY recorded_at, CASE WHEN presence THEN 0 WHEN NOT presence THEN 1 ELSE 2 END) AS rn
    FROM attendances) WHERE rn = 1),
sessions AS (
  SELECT sc.schedule_id, sc.title, sc.start_time, co.spec_id
  FROM schedule sc JOIN classes c ON c.class_id = sc.class_id JOIN courses co ON co.course_id = c.course_id),
offers AS (
  SELECT s.spec_id, s.title, s.start_time, o.schedule_id AS catch_up_id, o.start_time AS catch_up_date
  FROM (SELECT DISTINCT spec_id, title, start_time FROM sessions) s
  JOIN schedule o ON o.title = s.title AND o.start_time > s.start_time
  WHERE NOT EXISTS (SELECT 1 FROM sessions b WHERE b.spec_id = s.spec_id AND b.start_time = o.start_time)
  QUALIFY row_number() OVER (PARTITION BY s.spec_id, s.title, s.start_time ORDER BY o.start_time, o.schedule_id) = 1)
SELECT st.student_id, s.schedule_id, f.catch_up_id, f.catch_up_date
FROM students st
JOIN study_groups g ON g.group_id = st.group_id
JOIN sessions s ON s.spec_id = g.spec_id
LEFT JOIN marks m ON m.student_id = st.student_id AND m.schedule_id = s.schedule_id
LEFT JOIN offers f ON f.spec_id = s.spec_id AND f.title = s.title AND f.start_time = s.start_time
WHERE m.presence IS DISTINCT FROM true
