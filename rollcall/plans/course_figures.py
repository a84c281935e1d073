"""Stored attendance figures per course, kept current from batches of newly recorded marks.

The store under a folder holds the first mark of every pair of student and
session, and planned and attended per course. A batch changes the first marks
it brings; then the courses that its marks belong to are counted again from the
stored marks, all others are left alone. Counting again instead of adding up
differences makes a batch safe to repeat, also after a stop between the two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators import joins
from rollcall.operators.marks import PAIR, earliest_rows, mark_order
from rollcall.operators.sizing import checkpointed
from rollcall.plans import insights
from rollcall.sources import storage

MARKS, FIGURES = "marks", "figures"
UNDATED = 2**63 - 1  # stands for the order of a mark without a time, which comes after all others


def course_figures(t) -> DataFrame:
    """course_id, planned, attended for every course with an expected pair."""
    return insights.attendance_rate_by_course(t).select("course_id", "planned", "attended")


def _present(stored: DataFrame) -> DataFrame:
    """The stored first marks that say present, the only ones that figures count, dealt out by pair."""
    return stored.where("presence").repartition(*PAIR)


def store_figures(t, folder: str) -> None:
    """Store the first marks of ``t`` and the figures of all courses under ``folder``."""
    spark = t.students.sparkSession
    storage.replace_table(earliest_rows(t.attendances), f"{folder}/{MARKS}")
    stored = storage.read_current(spark, f"{folder}/{MARKS}")
    storage.replace_table(course_figures(t.replace(attendances=_present(stored))), f"{folder}/{FIGURES}")


def apply_marks(t, batch: DataFrame, folder: str) -> DataFrame:
    """Bring the store up to date with the marks in ``batch``; returns the courses whose attended changed.

    Columns: course_id, planned, attended_before, attended_after. The students,
    groups and timetable in ``t`` are those of the stored figures.
    """
    spark = batch.sparkSession
    before = storage.read_current(spark, f"{folder}/{FIGURES}")
    stored = storage.read_current(spark, f"{folder}/{MARKS}")
    order = F.coalesce(mark_order(), F.lit(UNDATED))
    known = stored.select(*PAIR, order.alias("_known"))
    first = earliest_rows(batch).join(known, PAIR, "left").where(F.col("_known").isNull() | (order < F.col("_known")))
    storage.upsert_rows(f"{folder}/{MARKS}", first.select(stored.columns), PAIR, all_differ=True)

    # Each pair of the batch once, so that a crowded session brings one row per student.
    sessions = joins.session_courses(t.schedule, t.classes, t.courses).select("schedule_id", "course_id")
    touched = checkpointed(batch.select(*PAIR).repartition(*PAIR).distinct().select("schedule_id").distinct().join(sessions, "schedule_id").select("course_id").distinct())
    now = storage.read_current(spark, f"{folder}/{MARKS}")
    recount = course_figures(t.replace(attendances=_present(now), courses=t.courses.join(touched, "course_id", "left_semi").select(t.courses.columns)))
    storage.upsert_rows(f"{folder}/{FIGURES}", recount.select(before.columns), ["course_id"])

    after = storage.read_current(spark, f"{folder}/{FIGURES}").select("course_id", "planned", F.col("attended").alias("attended_after"))
    changed = before.select("course_id", F.col("attended").alias("attended_before")).join(after, "course_id")
    return changed.where("attended_before != attended_after").select("course_id", "planned", "attended_before", "attended_after")
