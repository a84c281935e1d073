SELECT g.group_id, sc.start_time AS date, count(*) AS sessions, any_value(d.slots) AS slots
FROM study_groups g
JOIN courses co ON co.spec_id = g.spec_id
JOIN classes c ON c.course_id = co.course_id
JOIN schedule sc ON sc.class_id = c.class_id
JOIN (SELECT date, max(slots) AS slots FROM teaching_days GROUP BY date) d ON d.date = sc.start_time
GROUP BY g.group_id, sc.start_time
HAVING count(*) > any_value(d.slots)
