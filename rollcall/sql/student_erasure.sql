WITH gone AS (SELECT student_id FROM students WHERE group_id IN (SELECT group_id FROM study_groups WHERE year = 2019)),
members AS (SELECT student_id FROM students WHERE group_id IN (SELECT group_id FROM study_groups)),
taken AS (
  SELECT schedule_id FROM schedule JOIN classes USING (class_id) JOIN courses USING (course_id)
  WHERE spec_id IN (SELECT spec_id FROM study_groups)),
marks AS (
  SELECT student_id, schedule_id,
         first(presence ORDER BY recorded_at, CASE WHEN presence THEN 0 WHEN NOT presence THEN 1 ELSE 2 END) AS presence
  FROM attendances GROUP BY ALL),
stored(store, student_id) AS (
  SELECT 'students', student_id FROM students
  UNION ALL SELECT 'attendances', student_id FROM attendances
  UNION ALL SELECT 'key_values', student_id FROM students
  UNION ALL SELECT 'vertices', student_id FROM members
  UNION ALL SELECT 'edges', student_id FROM members
  UNION ALL SELECT 'edges', student_id FROM marks
            WHERE presence AND student_id IN (SELECT student_id FROM members) AND schedule_id IN (SELECT schedule_id FROM taken))
SELECT names.store, count(stored.store) AS rows_before, count(*) FILTER (student_id IN (SELECT student_id FROM gone)) AS rows_erased
FROM (VALUES ('students'), ('attendances'), ('key_values'), ('vertices'), ('edges')) names(store)
LEFT JOIN stored ON stored.store = names.store
GROUP BY names.store
