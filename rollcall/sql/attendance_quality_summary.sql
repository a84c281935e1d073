SELECT
  (SELECT count(*) FROM attendances) AS total_marks,
  (SELECT count(*) FROM attendances WHERE student_id NOT IN (SELECT student_id FROM students)) AS unknown_student,
  (SELECT count(*) FROM attendances WHERE schedule_id NOT IN (SELECT schedule_id FROM schedule)) AS unknown_session,
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM attendances GROUP BY student_id, schedule_id, presence, date, recorded_at)) AS exact_copies,
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM attendances GROUP BY student_id, schedule_id)) AS repeated_pairs,
  (SELECT count(*) FROM (SELECT student_id, schedule_id FROM attendances GROUP BY student_id, schedule_id
                         HAVING bool_or(presence) AND bool_or(NOT presence))) AS conflicting_pairs,
  (SELECT count(*) FROM attendances WHERE presence IS NULL) AS null_presence,
  (SELECT count(*) FROM attendances a JOIN schedule sc ON a.schedule_id = sc.schedule_id
   WHERE epoch_us(a.recorded_at) >= (epoch_us(sc.start_time::TIMESTAMP) + 8 * 86400000000)) AS late_marks
