"""Contact tracing: whom an infection could have reached through sessions attended together, and when.

The search moves along sessions, never along pairs of students. A session
passes the infection on if someone present was infectious that day; then
everyone present is reached that day and infectious from the next. Each pass
follows only the students whose day has just been found or moved forward, and
each session passes the infection on once, so all passes together read every
visit a bounded number of times. There are at most as many passes as days with
sessions, and usually a few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.filters import filter_period
from rollcall.operators.marks import present_pairs
from rollcall.operators.sizing import checkpointed
from rollcall.schemas import DEFAULT_END, DEFAULT_START


def visits(t, start: str, end: str) -> DataFrame:
    """student_id, schedule_id, day: which existing students were present at which of the period's sessions."""
    sessions = filter_period(t.schedule, start, end).select("schedule_id", F.col("start_time").alias("day"))
    present = present_pairs(t.attendances).join(t.students.select("student_id"), "student_id", "left_semi")
    return present.join(sessions, "schedule_id").select("student_id", "schedule_id", "day")


def most_present_student(present: DataFrame) -> int | None:
    """The student with the most visits, the smallest id among equals; None without visits."""
    row = present.groupBy("student_id").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "student_id").first()
    return row and row.student_id


def reached_students(present: DataFrame, first: int) -> DataFrame:
    """student_id, reached_on: the earliest day on which an infection starting from ``first`` can reach each student.

    ``present`` (student_id, schedule_id, day) is read in every pass and should
    be stored. ``first`` is infectious on every day; others from the day after they are reached.
    """
    spark = present.sparkSession
    reached = fresh = spark.createDataFrame([(first, None)], "student_id long, reached_on date")
    passed = present.select("schedule_id").limit(0)
    while True:
        infectious = F.col("reached_on").isNull() | (F.col("day") > F.col("reached_on"))
        spreading = checkpointed(
            present.join(fresh, "student_id").where(infectious).select("schedule_id").distinct().join(passed, "schedule_id", "left_anti")
        )
        met = present.join(spreading, "schedule_id").groupBy("student_id").agg(F.min("day").alias("day"))
        known = reached.select("student_id", "reached_on", F.lit(True).alias("known"))
        earlier = F.col("known").isNull() | (F.col("day") < F.col("reached_on"))
        fresh = checkpointed(met.join(known, "student_id", "left").where(earlier).select("student_id", F.col("day").alias("reached_on")))
        if fresh.isEmpty():
            return reached.where(F.col("student_id") != first)
        passed = checkpointed(passed.union(spreading))
        reached = checkpointed(reached.join(fresh, "student_id", "left_anti").union(fresh))


def contact_tracing(t, start: str = DEFAULT_START, end: str = DEFAULT_END, first: int | None = None) -> DataFrame:
    """student_id, reached_on for everyone reached in the period, both days included, except the first student.

    The first student is by default the one present at the most sessions.
    Presence counts whether or not the session is on the student's timetable.
    """
    present = checkpointed(visits(t, start, end))
    first = most_present_student(present) if first is None else first
    if first is None:
        return present.select("student_id", F.col("day").alias("reached_on"))
    return reached_students(present, first)
