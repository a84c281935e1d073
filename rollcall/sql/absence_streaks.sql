WITH timetable AS (
  SELECT s.schedule_id, s.start_time, co.spec_id
  FROM schedule s JOIN classes c ON c.class_id = s.class_id JOIN courses co ON co.course_id = c.course_id
),
pairs AS (
  SELECT st.student_id, t.schedule_id, t.start_time
  FROM students st JOIN study_groups g ON g.group_id = st.group_id JOIN timetable t ON t.spec_id = g.spec_id
),
first_mark AS (
  SELECT student_id, schedule_id, presence FROM (
    SELECT student_id, schedule_id, presence,
           row_number() OVER (PARTITION BY student_id, schedule_id
             ORDER BY recorded_at, CASE WHEN presence THEN 0 WHEN NOT presence THEN 1 ELSE 2 END) AS rn
    FROM attendances) WHERE rn = 1
),
flagged AS (
  SELECT p.student_id, p.schedule_id, p.start_time,
         CASE WHEN f.presence THEN 1 ELSE 0 END AS p
  FROM pairs p LEFT JOIN first_mark f ON f.student_id = p.student_id AND f.schedule_id = p.schedule_id
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY start_time NULLS LAST, schedule_id) AS pos
  FROM flagged
),
-- Brute force: for every session, the length of the absence run ending there is its
-- distance to the latest attended session before it (or to the start).
ends AS (
  SELECT o.student_id, o.pos, o.p,
         o.pos - coalesce((SELECT max(a.pos) FROM ordered a
                           WHERE a.student_id = o.student_id AND a.p = 1 AND a.pos < o.pos), 0) AS run_here
  FROM ordered o
),
totals AS (
  SELECT student_id, count(*) AS expected, sum(p) AS attended, max(pos) AS last_pos FROM ordered GROUP BY student_id
)
SELECT t.student_id, t.expected, t.attended,
       coalesce((SELECT max(run_here) FROM ends e WHERE e.student_id = t.student_id AND e.p = 0), 0)
         AS longest_absence_run,
       coalesce((SELECT run_here FROM ends e WHERE e.student_id = t.student_id AND e.pos = t.last_pos AND e.p = 0), 0)
         AS trailing_absence_run
FROM totals t
