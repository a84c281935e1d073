WITH marks AS (
  SELECT student_id, schedule_id, presence FROM (
    SELECT student_id, schedule_id, presence,
           row_number() OVER (PARTITION BY student_id, schedule_id
                              ORDER BY recorded_at,
                                       CASE WHEN presence THEN 0 WHEN NOT presence THEN 1 ELSE 2 END,
                                       date NULLS LAST) AS rn
    FROM attendances) WHERE rn = 1)
SELECT m.student_id, count(*) FILTER (WHERE m.presence) AS attended, count(*) AS total
FROM marks m JOIN schedule sc ON sc.schedule_id = m.schedule_id JOIN classes c ON c.class_id = sc.class_id
WHERE c.tag = 'специальная' AND m.student_id IN (SELECT student_id FROM students)
GROUP BY m.student_id
