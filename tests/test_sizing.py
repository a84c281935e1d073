"""Loads deal their rows out to as many tasks as the size of their input asks for."""

import pytest
from pyspark.sql import functions as F

from rollcall import jobs
from rollcall.operators import loads
from rollcall.plans import course_figures, database
from rollcall.plans.tableset import TableSet
from rollcall.schemas import TABLES
from rollcall.sources import storage
from rollcall.sources.tables import Tables

USUAL = 8  # shuffle partitions of the test session


@pytest.fixture
def root(spark, data_dir, monkeypatch):
    """Tables that count as large: a task for each 20 kB, and small partitions stay apart."""
    monkeypatch.setattr(storage, "TASK_BYTES", 20_000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield f"{data_dir}/sf0.01"
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == USUAL


def files(spark, path):
    return len(storage.read_current(spark, path).inputFiles())


def test_keyed_attendance_is_loaded_by_many_tasks(spark, root):
    assert len(jobs.attendance_load(spark, root).inputFiles()) > 2 * USUAL


def test_database_is_loaded_by_many_tasks(spark, root):
    folder = storage.job_folder(spark, "test-database")
    database.load_database(Tables(spark, root), folder)
    assert files(spark, f"{folder}/attendances") > 2 * USUAL


def test_course_figures_are_stored_by_many_tasks(spark, root):
    folder, t = storage.job_folder(spark, "test-figures"), Tables(spark, root)
    names = ("students", "study_groups", "schedule", "classes", "courses", "attendances")
    course_figures.store_figures(TableSet(**{n: getattr(t, n) for n in names}), folder)
    assert files(spark, f"{folder}/marks") > 2 * USUAL


def test_quality_summary_counts_in_many_tasks(spark, root):
    plan = jobs.attendance_quality_summary(spark, root)._jdf.queryExecution().toString()
    tasks = storage.shuffle_tasks(Tables(spark, root).attendances)
    assert tasks > 2 * USUAL and f", {tasks})" in plan


@pytest.mark.parametrize("load", [loads.load_absent_marks, loads.load_latest_marks])
def test_marks_are_merged_by_many_tasks(spark, root, load):
    path, marks = storage.job_folder(spark, "test-merge"), Tables(spark, root).attendances
    storage.replace_table(spark.createDataFrame([], TABLES["attendances"]).select("student_id", "schedule_id", "presence", "date"), path)
    load(path, marks)
    assert files(spark, path) > 2 * USUAL


@pytest.fixture
def many_partitions(spark, data_dir, monkeypatch):
    """A session with more shuffle partitions than the tables ask for, which Spark puts together up to 20 kB."""
    monkeypatch.setattr(storage, "SHUFFLED_BYTES", 20_000)
    spark.conf.set("spark.sql.shuffle.partitions", 100)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1kb")
    yield f"{data_dir}/sf0.01"
    spark.conf.set("spark.sql.shuffle.partitions", USUAL)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")


def test_database_load_keeps_tasks_small_with_many_partitions(spark, many_partitions):
    folder = storage.job_folder(spark, "test-database")
    database.load_database(Tables(spark, many_partitions), folder)
    assert files(spark, f"{folder}/attendances") > USUAL


def test_merged_marks_keep_tasks_small_with_many_partitions(spark, many_partitions):
    path, marks = storage.job_folder(spark, "test-merge"), Tables(spark, many_partitions).attendances
    storage.replace_table(spark.createDataFrame([], TABLES["attendances"]).select("student_id", "schedule_id", "presence", "date"), path)
    loads.load_absent_marks(path, marks)
    assert files(spark, path) > USUAL


@pytest.mark.parametrize("session_bytes, most", [("128MB", 40_000), ("10000b", 10_000)])
def test_marks_are_read_in_small_pieces(spark, monkeypatch, session_bytes, most):
    monkeypatch.setattr(storage, "READ_BYTES", 40_000)
    path, setting = storage.job_folder(spark, "test-reads"), "spark.sql.files.maxPartitionBytes"
    storage.replace_table(spark.range(100_000).coalesce(1), path)
    rows = storage.read_current(spark, path)
    size = sum(size for folder in storage.current_folders(spark, path) for _, size, _ in storage.list_files(spark, folder))
    spark.conf.set(setting, session_bytes)
    try:
        with storage.sized_shuffles(rows):
            assert rows.rdd.getNumPartitions() == -(-size // most) > 2
        assert spark.conf.get(setting) == session_bytes
    finally:
        spark.conf.unset(setting)


def test_group_hours_multiply_in_many_tasks(spark, data_dir):
    rows = jobs.group_hours_all(spark, f"{data_dir}/sf0.01")
    assert rows.select(F.spark_partition_id().alias("task")).distinct().count() >= USUAL
