"""The marks stream: late, repeated and replayed files, a stop and a restart."""

from pyspark.sql import functions as F

from rollcall import jobs
from rollcall.operators import marks
from rollcall.schemas import TABLES
from rollcall.sources import storage
from rollcall.streaming import marks as stream
from tests.fixture import d, table_set, ts


def test_restart_gives_the_batch_result(spark):
    t = table_set(spark)
    # Made-up marks arriving in three files, the last replaying the first and
    # carrying an earlier-recorded mark that arrives late.
    files = [
        [(1, 1, False, d("2023-09-01"), ts("2023-09-01T10:00:00")), (2, 1, True, d("2023-09-01"), ts("2023-09-01T10:00:00"))],
        [(1, 1, True, d("2023-09-01"), ts("2023-09-03T10:00:00")), (6, 3, True, d("2023-09-10"), ts("2023-09-10T10:00:00")),
         (77, 3, True, d("2023-09-10"), ts("2023-09-10T10:00:00"))],
        [(1, 1, False, d("2023-09-01"), ts("2023-09-01T10:00:00")), (6, 3, False, d("2023-09-10"), ts("2023-09-10T08:00:00"))],
    ]
    folder = storage.job_folder(spark, "test-stream")
    src, table = f"{folder}/in", f"{folder}/out/table"
    compactions = []
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, TABLES["attendances"]).coalesce(1).write.parquet(f"{src}/part={i}")
        stream.run_marks_stream(spark, f"{src}/*", t.students, t.schedule, f"{folder}/out", files_per_trigger=1)
        if i == 1:
            compactions.append(stream.compact_mark_table(spark, table))
    # One compaction and a newer batch folder, then everything folded into a second compaction.
    mixed = sorted(stream.read_mark_table(spark, table).collect())
    compactions.append(stream.compact_mark_table(spark, table))
    assert compactions[0] is not None and compactions[1] > compactions[0]
    assert sorted(stream.read_mark_table(spark, table).collect()) == mixed
    got = {(r.student_id, r.schedule_id): (r.presence, r.date) for r in stream.read_mark_table(spark, table).collect()}
    allrows = spark.createDataFrame([r for f in files for r in f], TABLES["attendances"])
    want = {
        (r.student_id, r.schedule_id): (r.presence, r.date)
        for r in marks.keyed_attendance(allrows, t.students, t.schedule).collect()
    }
    assert got == want
    assert got[(6, 3)] == (False, d("2023-09-10"))
    quarantined = stream.read_quarantine(spark, f"{folder}/out/quarantine").collect()
    assert [(r.student_id, r.schedule_id, r.reason) for r in quarantined] == [(77, 3, "unknown_student")]
    heads = {r.schedule_id: r.n for r in stream.present_headcount(stream.read_mark_table(spark, table), t.students, t.study_groups).collect()}
    assert heads == {1: 1}


def test_running_headcount_follows_late_and_replayed_marks(spark):
    t = table_set(spark)
    # Made-up marks in four files: session 1 gains students, then loses one to a
    # late mark recorded earlier, a replay changes nothing, and an unknown student
    # never counts.
    files = [
        [(1, 1, True, d("2023-09-01"), ts("2023-09-01T10:00:00")), (2, 1, True, d("2023-09-01"), ts("2023-09-01T10:00:00"))],
        [(3, 1, True, d("2023-09-01"), ts("2023-09-01T11:00:00")), (77, 1, True, d("2023-09-01"), ts("2023-09-01T10:00:00"))],
        [(2, 1, False, d("2023-09-01"), ts("2023-09-01T09:00:00")), (6, 3, None, d("2023-09-10"), ts("2023-09-10T10:00:00"))],
        [(1, 1, True, d("2023-09-01"), ts("2023-09-01T10:00:00")), (1, 1, False, d("2023-09-01"), ts("2023-09-05T10:00:00"))],
    ]
    folder = storage.job_folder(spark, "test-headcount")
    seen = []
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, TABLES["attendances"]).coalesce(1).write.parquet(f"{folder}/in/part={i}")
        stream.run_marks_stream(spark, f"{folder}/in/*", t.students, t.schedule, f"{folder}/out")
        table = stream.read_mark_table(spark, f"{folder}/out/table")
        seen.append({r.schedule_id: r.n for r in stream.present_headcount(table, t.students, t.study_groups).collect()})
    assert seen == [{1: 2}, {1: 3}, {1: 2}, {1: 2}]


def test_marks_dated_before_1970(spark):
    t = table_set(spark)
    # Made-up marks; the table is one file among neighbours whose names start alike.
    old = [(1, 1, True, d("1969-12-31"), ts("1969-12-31T10:00:00")), (2, 1, False, None, ts("2023-09-01T10:00:00"))]
    folder = storage.job_folder(spark, "test-old-marks")
    spark.createDataFrame(old, TABLES["attendances"]).write.parquet(f"{folder}/attendances.parquet")
    spark.createDataFrame([(3, 1, *old[0][2:])], TABLES["attendances"]).write.parquet(f"{folder}/attendances.parquet.old")
    source = jobs._as_glob(f"{folder}/attendances.parquet")
    stream.run_marks_stream(spark, source, t.students, t.schedule, f"{folder}/out")
    got = sorted(tuple(r) for r in stream.read_mark_table(spark, f"{folder}/out/table").collect())
    assert got == [(1, 1, True, d("1969-12-31")), (2, 1, False, None)]


def test_batch_output_is_written_once_and_partial_attempts_are_ignored(spark):
    table = f"{storage.job_folder(spark, 'test-write-once')}/table"
    # A stopped attempt: data files but no _SUCCESS marker.
    spark.createDataFrame([(9,)], "x long").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{table}/batch=0/stopped")
    assert stream.finished_folders(spark, table, "batch") == {}
    stream.write_once(spark.createDataFrame([(1,)], "x long"), table, "batch", 0)
    stream.write_once(spark.createDataFrame([(2,)], "x long"), table, "batch", 0)
    done = stream.finished_folders(spark, table, "batch")
    assert list(done) == [0]
    assert [r.x for r in spark.read.parquet(done[0]).collect()] == [1]
    assert storage.exists(spark, f"{table}/batch=0/stopped")
