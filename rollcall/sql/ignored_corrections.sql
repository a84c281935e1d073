WITH known AS (
  SELECT *, CASE WHEN presence THEN 0 WHEN NOT presence THEN 1 ELSE 2 END AS rank FROM attendances
  WHERE student_id IN (SELECT student_id FROM students) AND schedule_id IN (SELECT schedule_id FROM schedule)),
kept AS (
  SELECT student_id, schedule_id, presence FROM known
  QUALIFY row_number() OVER (PARTITION BY student_id, schedule_id ORDER BY recorded_at, rank) = 1),
latest AS (
  SELECT student_id, schedule_id, presence, recorded_at FROM known WHERE presence IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, schedule_id ORDER BY recorded_at DESC, rank) = 1)
SELECT student_id, schedule_id, k.presence AS presence_kept, l.presence AS presence_last, l.recorded_at AS corrected_at
FROM kept k JOIN latest l USING (student_id, schedule_id)
WHERE k.presence IS DISTINCT FROM l.presence
