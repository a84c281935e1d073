SELECT coalesce(max(class_id), 0) AS max_id FROM classes
