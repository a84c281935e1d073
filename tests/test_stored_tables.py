"""Stored tables: schema checks of every file, and loads that leave untouched data files in use."""

import pytest
from pyspark.sql import functions as F

from rollcall import jobs
from rollcall.operators import loads
from rollcall.schemas import TABLES
from rollcall.sources import storage
from rollcall.sources.tables import SchemaMismatch, read_table
from tests.fixture import d, table_set, ts


@pytest.mark.parametrize("drift", ["missing", "type"])
def test_a_drifted_file_is_found_also_when_it_arrives_later(spark, tmp_path, drift):
    classes = table_set(spark).classes.coalesce(1)
    path = str(tmp_path / "classes.parquet")
    classes.write.parquet(path)
    assert read_table(spark, str(tmp_path), "classes").count() == 10
    bad = classes.drop("tag") if drift == "missing" else classes.withColumn("class_id", F.col("class_id").cast("int"))
    bad.write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "classes")


def stored_files(spark, path):
    return {r[0] for r in storage.read_current(spark, path).select("_metadata.file_path").distinct().collect()}


def stored_rows(spark, path):
    return {(r.student_id, r.schedule_id): r.presence for r in storage.read_current(spark, path).collect()}


def test_small_batches_keep_untouched_files(spark):
    path = f"{storage.job_folder(spark, 'test-loads')}/attendance"
    day = d("2023-09-01")
    # Made-up marks: students 1 to 40 absent from session 1, in four files by student.
    target = spark.createDataFrame([(s, 1, False, day) for s in range(1, 41)], "student_id long, schedule_id long, presence boolean, date date")
    storage.replace_table(target.repartitionByRange(4, "student_id"), path)
    before = stored_files(spark, path)
    assert len(before) == 4
    at = ts("2024-02-01T10:00:00")
    batch = spark.createDataFrame([(1, 1, True, day, at), (99, 1, True, day, at)], TABLES["attendances"])

    loads.load_absent_marks(path, batch)
    assert before < stored_files(spark, path)
    rows = stored_rows(spark, path)
    assert len(rows) == 41 and rows[1, 1] is False and rows[99, 1] is True

    loads.load_latest_marks(path, batch)
    assert len(before & stored_files(spark, path)) == 3
    rows = stored_rows(spark, path)
    assert len(rows) == 41 and rows[1, 1] is True

    version = storage.current_version(spark, path)
    loads.load_latest_marks(path, batch)
    loads.load_absent_marks(path, batch)
    assert storage.current_version(spark, path) == version
    assert stored_rows(spark, path) == rows


def test_loading_the_same_marks_twice_leaves_the_same_tables(spark):
    t = table_set(spark)
    folder = storage.job_folder(spark, "test-load-twice")
    # Made-up mark of a student who does not exist.
    marks = t.attendances.unionByName(spark.createDataFrame([(77, 1, True, d("2023-09-01"), ts("2023-09-01T10:00:00"))], TABLES["attendances"]))
    seen = []
    for _ in range(2):
        jobs.load_attendance(marks, t.students, t.schedule, folder)
        seen.append([stored_rows(spark, f"{folder}/{name}") for name in ("attendance", "quarantine")])
    assert seen[0] == seen[1]
    assert len(seen[0][0]) == 10 and seen[0][1] == {(77, 1): True}
