SELECT sc.schedule_id, sc.class_id, sc.start_time, c.tag, c.type
FROM schedule sc JOIN classes c ON sc.class_id = c.class_id
WHERE c.tag = 'специальная'
