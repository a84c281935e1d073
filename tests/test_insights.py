"""Attendance insights on the small fixture, with answers worked out by hand."""

from rollcall.plans import insights
from tests.fixture import d, seed_rows, table_set, ts


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rate_by_course_and_department(spark):
    t = table_set(spark)
    counts = [(1, 3, 2, 66.67), (2, 2, 0, 0.0), (3, 2, 1, 50.0), (4, 1, 0, 0.0), (5, 1, 0, 0.0), (6, 1, 0, 0.0)]
    assert rows(insights.attendance_rate_by_course(t)) == [(n, f"Course {n}", *c) for n, *c in counts]
    assert rows(insights.department_attendance_summary(t)) == [(n, f"Department {n}", *c) for n, *c in counts]


def test_weekly_trend(spark):
    assert rows(insights.weekly_attendance_trend(table_set(spark))) == [
        (1, d("2023-08-28"), 3, 2, 66.67),
        (2, d("2023-09-04"), 2, 0, 0.0),
        (3, d("2023-09-04"), 2, 1, 50.0),
        (4, d("2023-09-11"), 1, 0, 0.0),
        (5, d("2023-09-18"), 1, 0, 0.0),
        (6, d("2023-09-25"), 1, 0, 0.0),
    ]


def test_audience_gap_and_off_timetable(spark):
    t = table_set(spark)
    assert rows(insights.session_audience_gap(t)) == [
        (1, 3, 2, 0), (2, 2, 0, 1), (3, 2, 1, 1), (4, 1, 0, 0), (5, 1, 0, 1), (6, 1, 0, 1),
        (7, 0, 0, 0), (8, 0, 0, 0), (9, 0, 0, 0), (10, 0, 0, 0),
    ]
    assert rows(insights.off_timetable_attendance(t)) == [(1, 1), (5, 1), (8, 1), (9, 1)]


def test_namesakes(spark):
    groups = [(g, "G-1" if g == 2 else name, *rest) for g, name, *rest in seed_rows()["study_groups"]]
    assert rows(insights.group_namesakes(table_set(spark, study_groups=groups))) == [("G-1", 2, 5)]


def test_quality_summary(spark):
    day = d("2023-09-01")
    # Made-up faults: an exact copy, an unknown student, an unknown session, a late contradiction, a null.
    faults = [
        (1, 1, True, day, ts("2023-09-01T10:00:00")),
        (77, 1, True, day, ts("2023-09-01T10:00:00")),
        (1, 99, True, day, ts("2023-09-01T10:00:00")),
        (2, 1, False, day, ts("2023-09-20T10:00:00")),
        (10, 6, None, d("2023-09-25"), ts("2023-09-25T10:00:00")),
    ]
    t = table_set(spark, attendances=seed_rows()["attendances"] + faults)
    (row,) = insights.attendance_quality_summary(t).collect()
    assert row.asDict() == {
        "total_marks": 15, "unknown_student": 1, "unknown_session": 1, "exact_copies": 1,
        "repeated_pairs": 2, "conflicting_pairs": 1, "null_presence": 1, "late_marks": 1,
    }


def test_document_reconcile(spark):
    assert rows(insights.org_document_reconcile(table_set(spark))) == [(n, "moved") for n in range(6, 11)]


def test_mark_latency(spark):
    # A made-up mark four days after its session.
    late = (2, 1, True, d("2023-09-01"), ts("2023-09-05T10:00:00"))
    t = table_set(spark, attendances=[*seed_rows()["attendances"], late])
    got = rows(insights.mark_latency_by_department(t))
    assert got[0] == (1, "Department 1", 4, 0.0, 0.0, 1.0, 4)
    assert [(r[0], r[2], r[6]) for r in got[1:]] == [(2, 2, 0), (3, 2, 0), (4, 1, 0), (5, 1, 0), (6, 1, 0)]


def test_classes_without_materials(spark):
    materials = [m for m in seed_rows()["materials"] if m[0] != 4]
    (row,) = insights.classes_without_materials(table_set(spark, materials=materials)).collect()
    assert (row.class_id, row.course_id, row.course_title, row.date) == (4, 4, "Course 4", d("2023-09-15"))


def test_absence_streaks(spark):
    # Class 1 gets five more sessions on the days after the first; student 1 comes to the first and the fourth.
    base = seed_rows()
    more = [(10 + i, "Topic 1, part 1", d(f"2023-09-0{i + 1}"), d(f"2023-09-0{i + 1}"), 1) for i in range(1, 6)]
    mark = (1, 13, True, d("2023-09-04"), ts("2023-09-04T10:00:00"))
    t = table_set(spark, schedule=base["schedule"] + more, attendances=[*base["attendances"], mark])
    got = rows(insights.absence_streaks(t))
    assert got[:3] == [(1, 6, 2, 2, 2), (2, 6, 1, 5, 5), (3, 6, 0, 6, 6)]
    assert got[5] == (6, 1, 1, 0, 0)
