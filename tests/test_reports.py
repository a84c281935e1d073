"""Reports on the small in-memory university, with answers worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from rollcall.plans import reports
from rollcall.schemas import TABLES
from tests.fixture import d, table_set, ts


def by_id(rows, key="student_id"):
    return {r[key]: r for r in rows}


def test_low_attendance_report(spark):
    rows = reports.low_attendance_report(table_set(spark)).collect()
    assert [r.student_id for r in rows] == [3, 7, 9, 1, 2, 6]
    assert [r.attendance_percent for r in rows] == [0.0, 0.0, 0.0, 100.0, 100.0, 100.0]
    assert {r.total_lectures for r in rows} == {6}
    r1 = by_id(rows)[1]
    assert (r1.code, r1.group, r1.specialty, r1.department) == ("S000000001", "G-1", "Specialty 1", "Department 1")


def test_low_attendance_recorded(spark):
    rows = reports.low_attendance_recorded(table_set(spark)).collect()
    assert [r.student_id for r in rows] == [3, 1, 2, 5, 6, 8]
    assert rows[0].attendance_percent == 0.0
    assert {r.total_lectures for r in rows} == {6}


def test_course_audience_counts(spark):
    t = table_set(spark)
    planned = reports.course_audience_planned(t, "").orderBy("class_title").collect()
    actual = reports.course_audience_actual(t, "").orderBy("class_title").collect()
    order = sorted(range(1, 11), key=lambda n: f"Topic {n}, part 1")
    want_planned = dict(zip(range(1, 11), [3, 2, 2, 1, 1, 1, 0, 0, 0, 0]))
    want_actual = dict(zip(range(1, 11), [2, 1, 2, 0, 1, 1, 0, 0, 0, 0]))
    assert [r.student_count_planned for r in planned] == [want_planned[n] for n in order]
    assert [r.student_count for r in actual] == [want_actual[n] for n in order]
    assert planned[0].date == "2023-09-01"


def test_course_audience_semesters(spark):
    t = table_set(spark)
    assert reports.course_audience_planned(t, "", year=2023, semester=1).count() == 0
    assert reports.course_audience_planned(t, "", year=2023, semester=2).count() == 10


def test_group_hours_report(spark):
    t = table_set(spark)
    got = {r.student_id: (r.planned_hours, r.attended_hours) for r in reports.group_hours_report(t, 1).collect()}
    assert got == {1: (2, 2), 2: (2, 2), 3: (2, 0)}
    got2 = {r.student_id: (r.planned_hours, r.attended_hours) for r in reports.group_hours_report(t, 2).collect()}
    assert got2 == {4: (2, 0), 5: (2, 0)}
    assert reports.group_hours_report(t, 4).count() == 0


def test_group_hours_by_duration(spark):
    t = table_set(spark)
    got = {r.student_id: (r.planned_hours, r.attended_hours) for r in reports.group_hours_by_duration(t, 1).collect()}
    assert got == {1: (2, 2), 2: (2, 2), 3: (2, 0)}
    assert reports.group_hours_by_duration(t, 2).count() == 0


def test_namesakes_merge_in_hours_report_only(spark):
    rows = table_set(spark).study_groups.collect()
    groups = [(r.group_id, "G-1" if r.group_id == 3 else r.name, r.year, r.spec_id) for r in rows]
    t = table_set(spark, study_groups=groups)
    merged = {r.student_id for r in reports.group_hours_report(t, 3).collect()}
    assert merged == {1, 2, 3, 6, 7}
    own = {r.student_id for r in reports.group_hours_by_duration(t, 3).collect()}
    assert own == {6, 7}


def test_duration_is_truncated_per_class(spark):
    rows = table_set(spark).classes.collect()
    classes = [tuple(r[:5]) + (90 if r.class_id == 1 else r.duration,) + tuple(r[6:]) for r in rows]
    t = table_set(spark, classes=classes)
    r5 = {r.student_id: r.planned_hours for r in reports.group_hours_report(t, 1).collect()}
    r6 = {r.student_id: r.planned_hours for r in reports.group_hours_by_duration(t, 1).collect()}
    assert r5[1] == 2 and r6[1] == 1


def test_unknown_parameters_give_empty_typed_results(spark):
    t = table_set(spark)
    r = reports.low_attendance_report(t, term="несуществующий")
    assert r.count() == 0 and r.columns == reports.REPORT_COLUMNS
    assert reports.course_audience_planned(t, "no such course").count() == 0
    assert reports.group_hours_report(t, 999).count() == 0


def test_hit_cap_applies_before_the_period(spark):
    # Three materials match; the cap keeps the two strongest, whose sessions are outside the period.
    mats = [
        (1, "a", "введение введение введение", 1),
        (2, "b", "введение введение", 2),
        (3, "c", "введение и ещё много других слов в тексте", 3),
    ]
    t = table_set(spark, materials=mats)
    assert reports.low_attendance_report(t, start="2023-09-10", end="2023-09-12", max_hits=2).count() == 0
    assert reports.low_attendance_report(t, start="2023-09-10", end="2023-09-12", max_hits=None).count() == 2


def test_planned_absences_and_null_presence(spark):
    # Student 1: session 1 without a mark; student 2: false; student 3: null.
    marks = [
        (2, 1, False, d("2023-09-01"), ts("2023-09-01T10:00:00")),
        (3, 1, None, d("2023-09-01"), ts("2023-09-01T10:00:00")),
    ]
    t = table_set(spark, attendances=marks)
    planned = by_id(reports.low_attendance_report(t).collect())
    assert planned[1].attendance_percent == planned[2].attendance_percent == planned[3].attendance_percent == 0.0
    recorded = {r.student_id for r in reports.low_attendance_recorded(t).collect()}
    assert recorded == {2, 3}


def test_half_rounds_to_even(spark):
    df = spark.createDataFrame([(1, 32), (3, 8), (2, 3)], "a long, t long")
    from rollcall.functions import attendance_percent

    got = [r.p for r in df.select(attendance_percent("a", "t").alias("p")).collect()]
    assert got == [3.12, 37.5, 66.67]


def test_ties_break_by_student_id(spark):
    # Twelve students of group 1, all absent from session 1.
    students = [(s, f"Student {s}", f"S{s:09d}", 1) for s in range(1, 13)]
    t = table_set(spark, students=students, attendances=[])
    rows = reports.low_attendance_report(t).collect()
    assert [r.student_id for r in rows] == list(range(1, 11))


def test_nested_attendance_report_is_utc_whatever_the_zone(spark):
    t = table_set(spark)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        doc = reports.nest_attendance_report(
            t, as_of=dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone(dt.timedelta(hours=3)))
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert len(doc) == 1
    assert doc[0].timestamp == dt.datetime(2024, 1, 1, 9, 0)
    assert [s.rank for s in doc[0].students] == [1, 2, 3, 4, 5, 6]
    assert doc[0].total_lectures == 6
    empty = reports.nest_attendance_report(t, term="несуществующий", as_of="2024-01-01 00:00:00").collect()
    assert len(empty) == 1 and empty[0].students == [] and empty[0].total_lectures == 0


def test_nested_group_report_sorted(spark):
    doc = reports.nest_group_report(table_set(spark), 1).collect()
    assert len(doc) == 1
    assert [s.student_id for s in doc[0].students] == [1, 2, 3]
    assert reports.nest_group_report(table_set(spark), 4).count() == 0


def test_group_hours_all_matches_per_group_reports(spark):
    t = table_set(spark)
    allrows = {(r.group_id, r.student_id, r.course_id): r for r in reports.group_hours_all(t).collect()}
    for g in range(1, 11):
        for r in reports.group_hours_report(t, g).collect():
            assert allrows.pop((g, r.student_id, r.course_id)) == r
    assert not allrows


def test_schema_of_report_columns(spark):
    r = reports.low_attendance_report(table_set(spark))
    types = {f.name: f.dataType.simpleString() for f in r.schema.fields}
    assert types["attendance_percent"] == "double" and types["total_lectures"] == "bigint"
    assert TABLES["students"]["student_id"].dataType.simpleString() == "bigint"
    assert r.filter(F.col("attendance_percent") > 100).count() == 0


def test_absence_streaks(spark):
    from rollcall.plans import insights
    from tests.fixture import seed_rows

    base = seed_rows()
    # Made-up rows: class 1 gets four more sessions, one without a date (it sorts last), and marks.
    extra = [(11, "Topic 1, part 1", d("2023-09-08"), None, 1), (12, "Topic 1, part 1", d("2023-09-15"), None, 1),
             (13, "Topic 1, part 1", d("2023-09-22"), None, 1), (14, "Topic 1, part 1", None, None, 1)]
    marks = base["attendances"] + [
        (1, 11, False, d("2023-09-08"), ts("2023-09-08T10:00:00")),
        (1, 13, True, d("2023-09-22"), ts("2023-09-22T10:00:00")),
        (1, 13, False, d("2023-09-22"), ts("2023-09-23T10:00:00")),  # a later re-mark does not count
        (2, 12, False, d("2023-09-15"), ts("2023-09-15T09:00:00")),
        (2, 12, True, d("2023-09-15"), ts("2023-09-15T09:00:00")),  # same instant: present wins
    ]
    t = table_set(spark, schedule=base["schedule"] + extra, attendances=marks)
    rows = by_id(insights.absence_streaks(t).collect())
    # Timetable order of group 1: sessions 1, 11, 12, 13, 14.
    assert tuple(rows[1])[1:] == (5, 2, 2, 1)  # P A A P A
    assert tuple(rows[2])[1:] == (5, 2, 2, 2)  # P A P A A
    assert tuple(rows[3])[1:] == (5, 0, 5, 5)  # A A A A A
    assert tuple(rows[4])[1:] == (1, 0, 1, 1)
    assert set(rows) == set(range(1, 11))


def test_reports_read_a_stored_text_index(spark):
    from rollcall.plans import text_index
    from rollcall.sources import storage

    t = table_set(spark)
    folder = storage.job_folder(spark, "test-index")
    text_index.build_index(t.materials, folder)
    index = (storage.read_current(spark, f"{folder}/postings"), storage.read_current(spark, f"{folder}/documents"))
    indexed = t.replace(text_index=index)
    assert reports.low_attendance_report(indexed).collect() == reports.low_attendance_report(t).collect()
    assert sorted(reports.matching_sessions_in_period(indexed, max_hits=2).collect()) == sorted(
        reports.matching_sessions_in_period(t, max_hits=2).collect()
    )
