SELECT student_id, schedule_id, presence, date FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id, schedule_id
                               ORDER BY recorded_at, CASE WHEN presence THEN 0 WHEN NOT presence THEN 1 ELSE 2 END,
                                        date NULLS LAST) AS rn
  FROM attendances
  WHERE student_id IN (SELECT student_id FROM students) AND schedule_id IN (SELECT schedule_id FROM schedule))
WHERE rn = 1
