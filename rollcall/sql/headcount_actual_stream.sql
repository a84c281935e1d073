WITH marks AS (
  SELECT student_id, schedule_id, presence FROM (
    SELECT student_id, schedule_id, presence,
           row_number() OVER (PARTITION BY student_id, schedule_id
                              ORDER BY recorded_at,
                                       CASE WHEN presence THEN 0 WHEN NOT presence THEN 1 ELSE 2 END,
                                       date NULLS LAST) AS rn
    FROM attendances) WHERE rn = 1)
SELECT m.schedule_id, count(*) AS n FROM marks m
JOIN students s ON s.student_id = m.student_id JOIN study_groups g ON g.group_id = s.group_id
WHERE m.presence AND m.schedule_id IN (SELECT schedule_id FROM schedule)
GROUP BY m.schedule_id
