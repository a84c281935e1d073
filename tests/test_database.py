"""Loading all tables under the database's constraints. All rows are made up for the test."""

from rollcall.plans import database
from rollcall.sources import storage
from tests.fixture import d, seed_rows, table_set, ts


def broken_tables(spark):
    rows = seed_rows()
    rows["universities"] = [(n, name + " " * 300 if n == 2 else "x" * 255 + " y" if n == 5 else name) for n, name in rows["universities"]]
    rows["specialties"][2] = (3, None, "longer than ten", None)
    rows["students"] += [(11, "No group", "S11", None), (12, "Unknown group", None, 77), (13, "Long code", "é" * 21, 1), (14, "Full code", "é" * 20 + "  ", 1)]
    rows["attendances"] += [
        (1, 1, True, d("2023-08-01"), ts("2023-09-01T10:00:00")),  # the same time, an earlier date
        (1, 1, False, None, ts("2023-12-01T10:00:00")),
        (12, 1, True, None, ts("2023-09-01T10:00:00")),
        (12, 99, True, None, ts("2023-09-01T10:00:00")),
        (12, 99, True, None, ts("2023-09-01T10:00:00")),
    ]
    return table_set(spark, **rows)


def stored(spark, path):
    return storage.read_current(spark, path).collect()


def test_rejection_passes_down_and_a_rerun_changes_nothing(spark):
    t, folder = broken_tables(spark), storage.job_folder(spark, "test-database")
    report = {r.table_name: tuple(r)[1:] for r in database.load_database(t, folder).collect()}
    # University 5 falls, with institutes 9 and 10 (no departments: departments 10 to 5 belong to institutes 1 to 5).
    assert report["universities"] == (10, 9, 1, 0)
    assert report["institutes"] == (10, 8, 2, 0)
    assert report["departments"] == (10, 10, 0, 0)
    # Specialty 3 falls, with its course, group, students 6 and 7, class, material, session and marks.
    assert all(report[name] == (10, 9, 1, 0) for name in ("specialties", "courses", "study_groups", "classes", "materials", "schedule"))
    assert report["students"] == (14, 10, 4, 0)
    assert report["attendances"] == (15, 7, 6, 2)
    names = {r.university_id: r.name for r in stored(spark, f"{folder}/universities")}
    assert names[2] == "University 2" + " " * 243
    assert {r.student_id: r.code for r in stored(spark, f"{folder}/students")}[14] == "é" * 20
    kept = {(r.student_id, r.schedule_id): r for r in stored(spark, f"{folder}/attendances")}
    assert kept[1, 1].presence and kept[1, 1].date == d("2023-08-01") and kept[1, 1].recorded_at is not None
    rejected = stored(spark, f"{folder}/rejected/attendances")
    assert sorted(len(r.broken) for r in rejected if r.student_id == 12) == [1, 2, 2]
    assert [r.broken for r in stored(spark, f"{folder}/rejected/institutes")] == [["institutes.university_id refers to universities"]] * 2
    versions = lambda: [storage.current_version(spark, f"{folder}/{part}{name}") for part in ("", "rejected/") for name in database.KEYS]
    before = versions()
    assert {r.table_name: tuple(r)[1:] for r in database.load_database(t, folder).collect()} == report
    assert versions() == before
    database.load_database(t.replace(universities=t.universities.limit(0)), folder)
    assert storage.read_current(spark, f"{folder}/attendances").count() == 0
