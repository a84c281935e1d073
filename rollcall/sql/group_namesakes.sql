SELECT g.name, count(DISTINCT g.group_id) AS groups,
       (SELECT count(*) FROM students s JOIN study_groups g2 ON s.group_id = g2.group_id WHERE g2.name = g.name) AS students
FROM study_groups g WHERE g.name IS NOT NULL GROUP BY g.name HAVING count(*) >= 2
