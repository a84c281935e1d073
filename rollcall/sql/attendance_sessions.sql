SELECT a.student_id, a.schedule_id, a.presence, a.date, a.recorded_at, sc.class_id
FROM attendances a JOIN schedule sc ON a.schedule_id = sc.schedule_id
