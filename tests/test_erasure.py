"""Erasing students from all stores. All students and marks are made up for the test."""

import pytest

from rollcall.plans import erasure
from rollcall.sources import storage
from tests.fixture import seed_rows, table_set, ts


def erased_tables(spark):
    rows = seed_rows()
    rows["study_groups"][1] = (2, "G-2", 2019, 2)
    rows["students"] += [(11, "No group", "S11", None)]
    rows["attendances"] += [
        (4, 2, True, None, ts("2023-12-01T10:00:00")),  # a correction that comes too late
        (4, 2, True, None, ts("2023-12-01T10:00:00")),
        (5, 99, True, None, ts("2023-12-01T10:00:00")),  # an unknown session
        (77, 1, True, None, ts("2023-12-01T10:00:00")),  # an unknown student
    ]
    return table_set(spark, **rows)


def contents(stores):
    return {name: sorted(map(str, stores.read(name).collect())) for name in erasure.STORES}


def files_with(stores, store, column, value):
    """Data files of any version that hold a row about the student."""
    found = [f for part in storage.list_names(stores.spark, stores.path(store)) if part.startswith("_data-")
             for f in storage.list_files(stores.spark, f"{stores.path(store)}/{part}")]
    return [f for f, _, _ in found if f.endswith(".parquet") and stores.spark.read.parquet(f).where(f"{column} = {value}").count()]


def test_no_store_or_earlier_version_keeps_an_erased_student(spark):
    t = erased_tables(spark)
    stores, ids = erasure.StudentStores(t), erasure.students_of_year(t.students, t.study_groups, 2019)
    before = contents(stores)
    report = {r.store: (r.rows_before, r.rows_erased) for r in stores.erase(ids).collect()}
    # Students 4 and 5 go. Of their marks, only that of 5 for session 3 says they attended.
    assert report == {"students": (11, 2), "attendances": (14, 5), "key_values": (11, 2), "vertices": (10, 2), "edges": (17, 3)}
    about = {"students": "student_id={},", "attendances": "student_id={},", "key_values": "student:{}'", "vertices": "id={},", "edges": "src={},"}
    assert contents(stores) == {name: [r for r in rows if not any(about[name].format(s) in r for s in (4, 5))] for name, rows in before.items()}
    assert not files_with(stores, "students", "student_id", 4) and not files_with(stores, "attendances", "student_id", 5)
    assert files_with(stores, "attendances", "student_id", 77)
    assert [r.rows_erased for r in stores.erase(ids).collect()] == [0] * 5


def test_a_stopped_erasure_is_finished_by_the_next(spark, monkeypatch):
    stores = erasure.StudentStores(erased_tables(spark))
    ids = spark.createDataFrame([(5,), (12345,), (None,)], "student_id long")
    with monkeypatch.context() as patch:
        patch.setattr(stores, "_forget_versions", lambda store: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stores.erase(ids)
    assert files_with(stores, "attendances", "student_id", 5)  # the earlier version still has them
    stores.erase(ids)
    assert not files_with(stores, "attendances", "student_id", 5)
    assert {r.rows_erased for r in stores.erase(ids).collect()} == {0}
