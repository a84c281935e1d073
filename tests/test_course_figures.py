"""Figures per course after batches of marks, and corrections, clashes and topics worked out by hand. All marks are made up."""

from rollcall.plans import course_figures, insights
from rollcall.schemas import TABLES
from rollcall.sources import storage
from tests.fixture import d, table_set, ts


def marks(spark, rows):
    return spark.createDataFrame([(s, c, p, None, ts(f"{day}T10:00:00")) for s, c, p, day in rows], TABLES["attendances"])


def figures(spark, folder):
    return {r.course_id: (r.planned, r.attended) for r in storage.read_current(spark, f"{folder}/figures").collect()}


def test_batches_leave_the_figures_of_a_full_recount(spark):
    t, folder = table_set(spark), storage.job_folder(spark, "test-figures")
    course_figures.store_figures(t, folder)
    assert figures(spark, folder) == {1: (3, 2), 2: (2, 0), 3: (2, 1), 4: (1, 0), 5: (1, 0), 6: (1, 0)}
    late = [(3, 1, True, "2024-01-01"), (5, 2, True, "2024-01-01"), (4, 2, True, "2023-09-01"), (8, 4, None, "2024-01-01"), (9, 6, True, "2024-01-01"), (77, 1, True, "2024-01-01"), (9, 5, True, "2024-01-02")]
    # Student 3 has an earlier mark already; 4 gets an even earlier one; 8's first mark says nothing; 9 is only expected in course 5.
    changed = course_figures.apply_marks(t, marks(spark, late), folder).collect()
    assert sorted(map(tuple, changed)) == [(2, 2, 0, 2), (5, 1, 0, 1)]
    whole = t.replace(attendances=t.attendances.unionByName(marks(spark, late)))
    assert figures(spark, folder) == {r.course_id: (r.planned, r.attended) for r in course_figures.course_figures(whole).collect()}
    versions = [storage.current_version(spark, f"{folder}/{name}") for name in ("marks", "figures")]
    assert course_figures.apply_marks(t, marks(spark, late), folder).count() == 0
    assert course_figures.apply_marks(t, marks(spark, [(8, 4, True, "2024-02-01")]), folder).count() == 0
    assert [storage.current_version(spark, f"{folder}/{name}") for name in ("marks", "figures")] == versions


def test_a_batch_meets_the_stored_marks_once_also_those_without_a_time(spark, monkeypatch):
    timed = lambda rows: spark.createDataFrame([(s, c, p, None, day and ts(f"{day}T10:00:00")) for s, c, p, day in rows], TABLES["attendances"])
    t, folder, plans = table_set(spark), storage.job_folder(spark, "test-figures"), []
    before = t.replace(attendances=timed([(1, 1, False, None), (2, 1, True, None), (3, 1, False, "2023-09-01")]))
    course_figures.store_figures(before, folder)
    write = storage._write_folder
    monkeypatch.setattr(storage, "_write_folder", lambda df, path, **o: plans.append((path, df._jdf.queryExecution().optimizedPlan().toString())) or write(df, path, **o))
    batch = timed([(1, 1, True, "2024-01-01"), (2, 1, False, None), (3, 1, True, None)])  # only the first has a time, which its stored mark lacks
    assert [tuple(r) for r in course_figures.apply_marks(t, batch, folder).collect()] == [(1, 3, 0, 1)]
    assert next(plan for path, plan in plans if path.endswith("/marks")).count("Relation [") == 1
    stored = {(r.student_id, r.presence) for r in storage.read_current(spark, f"{folder}/marks").collect()}
    assert stored == {(1, True), (2, None), (3, False)}
    version = storage.current_version(spark, f"{folder}/marks")
    assert course_figures.apply_marks(t, batch, folder).count() == 0 and storage.current_version(spark, f"{folder}/marks") == version


def test_corrections_that_stand(spark):
    rows = [
        (1, 1, False, "2023-09-01"), (1, 1, True, "2023-09-02"),  # corrected
        (2, 1, True, "2023-09-01"), (2, 1, False, "2023-09-02"), (2, 1, True, "2023-09-03"),  # taken back
        (3, 1, None, "2023-09-01"), (3, 1, False, "2023-09-02"), (3, 1, None, "2023-09-03"),  # said later what was open
        (4, 1, None, "2023-09-01"), (5, 1, True, "2023-09-01"), (5, 1, True, "2023-09-01"),
        (6, 1, False, "2023-09-01"), (6, 1, False, "2023-09-02"), (6, 1, True, "2023-09-02"),  # true wins at one instant
        (77, 1, True, "2023-09-01"), (77, 1, False, "2023-09-02"), (1, 77, True, "2023-09-01"), (1, 77, False, "2023-09-02"),
    ]
    found = insights.ignored_corrections(table_set(spark).replace(attendances=marks(spark, rows))).collect()
    assert {tuple(r)[:4] + (r.corrected_at.day,) for r in found} == {(1, 1, False, True, 2), (3, 1, None, False, 2), (6, 1, False, True, 2)}


def test_clashes_on_days_listed_several_times_or_without_room(spark):
    sessions = [(1, "a", d("2023-09-01"), None, 1), (2, "b", d("2023-09-01"), None, 1), (3, "c", d("2023-09-02"), None, 1), (4, "d", None, None, 1), (5, "e", d("2023-09-03"), None, 1), (6, "f", d("2023-09-04"), None, 1), (7, "g", d("2023-09-05"), None, 2), (8, "h", d("2023-09-05"), None, 2)]
    days = [(1, d("2023-09-01"), 1), (2, d("2023-09-01"), 2), (3, d("2023-09-02"), 0), (4, d("2023-09-02"), None), (5, d("2023-09-03"), None), (6, d("2023-09-05"), 1)]
    t = table_set(spark, schedule=sessions, teaching_days=days)
    assert {tuple(r) for r in insights.timetable_clashes(t).collect()} == {(1, d("2023-09-02"), 1, 0), (2, d("2023-09-05"), 2, 1)}


def test_a_topic_counts_each_session_once(spark):
    materials = [(1, "t", "Common one one", 1), (2, "t", "common again", 1), (3, "t", "common", 2), (4, "t", "common unplanned", 7), (5, "t", "lost", None), (6, "t", None, 3)]
    found = {r.token: tuple(r)[1:] for r in insights.topic_attendance(table_set(spark, materials=materials)).collect()}
    assert found == {"common": (2, 5, 2, 40.0), "one": (1, 3, 2, 200 / 3), "again": (1, 3, 2, 200 / 3)}
