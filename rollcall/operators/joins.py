"""Relational joins between the curriculum tables.

The timetable rule: a group is expected at every session of every course of
its specialty. A student is expected at a session when the student's group
exists and shares ``spec_id`` with the course of the session's class. Every
"planned" number follows from it; there is no enrolment table.

All joins are equi-joins on keys that are unique on one side, so their sizes
never exceed the many side, except the timetable fan-out itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def student_groups(students: DataFrame, groups: DataFrame) -> DataFrame:
    """student_id, group_id, spec_id for students whose group exists."""
    return students.select("student_id", "group_id").join(
        groups.select("group_id", "spec_id"), "group_id"
    )


def group_sizes(students: DataFrame, groups: DataFrame) -> DataFrame:
    """group_id, spec_id, students: member count of every existing group (0 if none)."""
    counts = students.groupBy("group_id").agg(F.count("*").alias("students"))
    return (
        groups.select("group_id", "spec_id")
        .join(counts, "group_id", "left")
        .select("group_id", "spec_id", F.coalesce("students", F.lit(0)).alias("students"))
    )


def session_courses(schedule: DataFrame, classes: DataFrame, courses: DataFrame) -> DataFrame:
    """Sessions whose class and course exist, with class and course attributes.

    Columns: schedule_id, title, start_time, end_time, class_id, type, tag,
    duration, course_id, course_title, spec_id.
    """
    cl = classes.select("class_id", "type", "tag", "duration", "course_id")
    co = courses.select("course_id", F.col("title").alias("course_title"), "spec_id")
    return (
        schedule.select("schedule_id", "title", "start_time", "end_time", "class_id")
        .join(cl, "class_id")
        .join(co, "course_id")
    )


def taken_sessions(
    schedule: DataFrame, classes: DataFrame, courses: DataFrame, groups: DataFrame
) -> DataFrame:
    """Sessions some group takes: their course's specialty has at least one group."""
    return session_courses(schedule, classes, courses).join(
        groups.select("spec_id"), "spec_id", "left_semi"
    )


def group_timetable(
    schedule: DataFrame, classes: DataFrame, courses: DataFrame, groups: DataFrame
) -> DataFrame:
    """One row per (session, group expected at it), through class, course and specialty."""
    return (
        session_courses(schedule, classes, courses)
        .join(groups.select("group_id", "spec_id"), "spec_id")
        .select(
            "schedule_id",
            "group_id",
            "title",
            "start_time",
            "duration",
            "course_id",
            "course_title",
            "tag",
        )
    )


def planned_sessions(
    students: DataFrame,
    groups: DataFrame,
    schedule: DataFrame,
    classes: DataFrame,
    courses: DataFrame,
) -> DataFrame:
    """Every (student_id, group_id, schedule_id) where the student is expected.

    This is the largest intermediate of the model (students times their
    specialty's sessions). The reports avoid it by counting per specialty or
    per group instead; it is built only where each pair is an output row.
    """
    timetable = session_courses(schedule, classes, courses).select("schedule_id", "spec_id")
    return student_groups(students, groups).join(timetable, "spec_id").select(
        "student_id", "group_id", "schedule_id"
    )


def class_owner_groups(classes: DataFrame, courses: DataFrame, groups: DataFrame) -> DataFrame:
    """(class_id, group_id) for each group that takes the class, scheduled or not.

    Class and group ids are unique, so each pair occurs once without a distinct.
    """
    return (
        classes.select("class_id", "course_id")
        .join(courses.select("course_id", "spec_id"), "course_id")
        .join(groups.select("group_id", "spec_id"), "spec_id")
        .select("class_id", "group_id")
    )


def student_curriculum(
    students: DataFrame, groups: DataFrame, courses: DataFrame, classes: DataFrame
) -> DataFrame:
    """Every student with every class of the courses of the group's specialty."""
    return (
        student_groups(students, groups)
        .join(courses.select("course_id", "spec_id"), "spec_id")
        .join(classes.select("class_id", "course_id", "type", "tag", "duration"), "course_id")
        .select("student_id", "class_id", "course_id", "type", "tag", "duration")
    )


def student_profiles(students: DataFrame, groups: DataFrame, specialties: DataFrame) -> DataFrame:
    """Students whose group and specialty exist, with group name, specialty name and dept_id."""
    return (
        students.select("student_id", "code", "full_name", "group_id")
        .join(groups.select("group_id", F.col("name").alias("group_name"), "spec_id"), "group_id")
        .join(
            specialties.select("spec_id", F.col("name").alias("specialty"), "dept_id"), "spec_id"
        )
        .select("student_id", "code", "full_name", "group_name", "specialty", "dept_id")
    )


def course_classes(classes: DataFrame, courses: DataFrame) -> DataFrame:
    """Classes of existing courses, with the course title."""
    return classes.join(
        courses.select("course_id", F.col("title").alias("course_title")), "course_id"
    ).select(
        "class_id",
        "course_id",
        "course_title",
        "title",
        "type",
        "tag",
        "date",
        "duration",
        "requirements",
    )


def attendance_sessions(attendances: DataFrame, schedule: DataFrame) -> DataFrame:
    """Marks of existing sessions with the session's class_id; repeated marks kept.

    Every raw mark is an output row, so a crowded session cannot be reduced
    first. Adaptive execution broadcasts the session-to-class map while it is
    small, and splits the crowded session's marks otherwise.
    """
    sessions = schedule.select("schedule_id", "class_id")
    return attendances.join(sessions, "schedule_id").select(
        "student_id", "schedule_id", "presence", "date", "recorded_at", "class_id"
    )


def sessions_for_classes(schedule: DataFrame, class_ids: DataFrame) -> DataFrame:
    """Sessions whose class_id is in a computed id set (a semi-join)."""
    return schedule.join(class_ids.select("class_id"), "class_id", "left_semi").select(*schedule.columns)


def unrecorded_pairs(planned: DataFrame, attendances: DataFrame) -> DataFrame:
    """Planned (student_id, schedule_id) pairs with no mark at all, whatever its presence."""
    return planned.select("student_id", "schedule_id").join(
        attendances.select("student_id", "schedule_id"), ["student_id", "schedule_id"], "left_anti"
    )


def student_session_grid(students: DataFrame, sessions: DataFrame) -> DataFrame:
    """All (student, session) pairs of two narrowed sides: one group's students, one course's sessions.

    The product is the requested output; callers narrow both sides first.
    """
    return students.select("student_id").crossJoin(sessions.select("schedule_id"))


def merge_planned_attended(planned: DataFrame, attended: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of attended counts onto planned counts; missing attended is 0."""
    out = planned.join(attended, keys, "left")
    return out.withColumn("attended_hours", F.coalesce("attended_hours", F.lit(0)).cast("bigint"))


def join_on_title_date(classes: DataFrame, counts: DataFrame, name: str) -> DataFrame:
    """Classes with ``name`` = the count of their (title, date), 0 when there is none.

    ``counts`` holds title, date, n, aggregated once for all classes; classes
    are matched on their title and date, not on class id, so every class
    sharing a title and date gets the same count. A null title or date never
    matches and gives 0.
    """
    c = counts.select(F.col("title").alias("_t"), F.col("date").alias("_d"), F.col("n").alias("_n"))
    out = classes.join(c, (classes["title"] == c["_t"]) & (classes["date"] == c["_d"]), "left")
    return out.withColumn(name, F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")).drop("_t", "_d", "_n")
