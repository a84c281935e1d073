WITH marks AS (
  SELECT student_id, schedule_id, presence FROM (
    SELECT student_id, schedule_id, presence,
           row_number() OVER (PARTITION BY student_id, schedule_id
                              ORDER BY recorded_at,
                                       CASE WHEN presence THEN 0 WHEN NOT presence THEN 1 ELSE 2 END,
                                       date NULLS LAST) AS rn
    FROM attendances) WHERE rn = 1),
gid AS (SELECT min(group_id) AS g FROM study_groups),
members AS (SELECT student_id, full_name FROM students WHERE group_id = (SELECT g FROM gid)),
cls AS (
  SELECT c.class_id, c.course_id, c.duration FROM classes c JOIN courses co ON c.course_id = co.course_id
  WHERE c.type = 'Лекция' AND c.tag = 'специальная'
    AND co.spec_id = (SELECT spec_id FROM study_groups WHERE group_id = (SELECT g FROM gid))),
planned AS (
  SELECT m.student_id, c.course_id, sum(c.duration // 60) AS planned_hours FROM members m, cls c GROUP BY m.student_id, c.course_id),
att AS (
  SELECT mk.student_id, c.course_id, 2 * count(*) AS attended_hours
  FROM marks mk JOIN schedule sc ON sc.schedule_id = mk.schedule_id JOIN cls c ON c.class_id = sc.class_id
  WHERE mk.presence GROUP BY mk.student_id, c.course_id)
SELECT (SELECT g FROM gid) AS group_id, (SELECT name FROM study_groups WHERE group_id = (SELECT g FROM gid)) AS group_name,
       p.student_id, mb.full_name AS student_name, p.course_id, co.title AS course_title, p.planned_hours,
       coalesce(a.attended_hours, 0) AS attended_hours
FROM planned p JOIN members mb ON mb.student_id = p.student_id JOIN courses co ON co.course_id = p.course_id
LEFT JOIN att a ON a.student_id = p.student_id AND a.course_id = p.course_id
