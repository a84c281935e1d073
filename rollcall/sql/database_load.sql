WITH u AS (SELECT * FROM universities WHERE length(rtrim(substr(name, 256), ' ')) = 0 OR name IS NULL),
i AS (SELECT * FROM institutes WHERE (length(rtrim(substr(name, 256), ' ')) = 0 OR name IS NULL)
      AND (university_id IS NULL OR university_id IN (SELECT university_id FROM u))),
d AS (SELECT * FROM departments WHERE institute_id IS NULL OR institute_id IN (SELECT institute_id FROM i)),
sp AS (SELECT * FROM specialties WHERE (length(rtrim(substr(code, 11), ' ')) = 0 OR code IS NULL)
       AND (dept_id IS NULL OR dept_id IN (SELECT dept_id FROM d))),
co AS (SELECT * FROM courses WHERE spec_id IS NULL OR spec_id IN (SELECT spec_id FROM sp)),
g AS (SELECT * FROM study_groups WHERE spec_id IS NULL OR spec_id IN (SELECT spec_id FROM sp)),
st AS (SELECT * FROM students WHERE (length(rtrim(substr(code, 21), ' ')) = 0 OR code IS NULL)
       AND (group_id IS NULL OR group_id IN (SELECT group_id FROM g))),
c AS (SELECT * FROM classes WHERE course_id IS NULL OR course_id IN (SELECT course_id FROM co)),
m AS (SELECT * FROM materials WHERE class_id IS NULL OR class_id IN (SELECT class_id FROM c)),
sc AS (SELECT * FROM schedule WHERE class_id IS NULL OR class_id IN (SELECT class_id FROM c)),
a AS (SELECT * FROM attendances WHERE (student_id IS NULL OR student_id IN (SELECT student_id FROM st))
      AND (schedule_id IS NULL OR schedule_id IN (SELECT schedule_id FROM sc))),
counts(table_name, rows_read, kept, loaded) AS (
  SELECT 'universities', (SELECT count(*) FROM universities), (SELECT count(*) FROM u), (SELECT count(*) FROM u)
  UNION ALL SELECT 'institutes', (SELECT count(*) FROM institutes), (SELECT count(*) FROM i), (SELECT count(*) FROM i)
  UNION ALL SELECT 'departments', (SELECT count(*) FROM departments), (SELECT count(*) FROM d), (SELECT count(*) FROM d)
  UNION ALL SELECT 'specialties', (SELECT count(*) FROM specialties), (SELECT count(*) FROM sp), (SELECT count(*) FROM sp)
  UNION ALL SELECT 'courses', (SELECT count(*) FROM courses), (SELECT count(*) FROM co), (SELECT count(*) FROM co)
  UNION ALL SELECT 'study_groups', (SELECT count(*) FROM study_groups), (SELECT count(*) FROM g), (SELECT count(*) FROM g)
  UNION ALL SELECT 'students', (SELECT count(*) FROM students), (SELECT count(*) FROM st), (SELECT count(*) FROM st)
  UNION ALL SELECT 'classes', (SELECT count(*) FROM classes), (SELECT count(*) FROM c), (SELECT count(*) FROM c)
  UNION ALL SELECT 'materials', (SELECT count(*) FROM materials), (SELECT count(*) FROM m), (SELECT count(*) FROM m)
  UNION ALL SELECT 'schedule', (SELECT count(*) FROM schedule), (SELECT count(*) FROM sc), (SELECT count(*) FROM sc)
  UNION ALL SELECT 'attendances', (SELECT count(*) FROM attendances), (SELECT count(*) FROM a),
                   (SELECT count(*) FROM (SELECT DISTINCT student_id, schedule_id FROM a)))
SELECT table_name, rows_read, loaded AS rows_loaded, rows_read - kept AS rows_rejected, kept - loaded AS rows_repeated
FROM counts
