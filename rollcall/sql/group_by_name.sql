SELECT * FROM study_groups
WHERE name = (SELECT name FROM study_groups WHERE group_id = (SELECT min(group_id) FROM study_groups))
