SELECT s.student_id, s.full_name AS student_name FROM students s
WHERE s.group_id IN (
  SELECT group_id FROM study_groups
  WHERE name = (SELECT name FROM study_groups WHERE group_id = (SELECT min(group_id) FROM study_groups)))
