WITH marks AS (
  SELECT student_id, schedule_id, presence FROM (
    SELECT student_id, schedule_id, presence,
           row_number() OVER (PARTITION BY student_id, schedule_id
                              ORDER BY recorded_at,
                                       CASE WHEN presence THEN 0 WHEN NOT presence THEN 1 ELSE 2 END,
                                       date NULLS LAST) AS rn
    FROM attendances) WHERE rn = 1),
sv AS (SELECT student_id FROM students WHERE group_id IN (SELECT group_id FROM study_groups))
SELECT 'MEMBER_OF' AS type, student_id AS src, group_id AS dst FROM students
WHERE group_id IN (SELECT group_id FROM study_groups)
UNION
SELECT 'ATTENDED', m.student_id, m.schedule_id FROM marks m
WHERE m.presence AND m.student_id IN (SELECT student_id FROM sv) AND m.schedule_id IN (SELECT schedule_id FROM schedule)
