"""Exact aggregations over the timetable and the marks.

The student-by-session fan-out is never built here. Planned counts are taken
per specialty (or per group) and joined to students; attended counts start
from present marks, which are at most one per pair, and are checked against
the timetable by joining on (student_id, spec_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators import joins
from rollcall.operators.marks import earliest_marks, present_pairs
from rollcall.schemas import HOURS_PER_SESSION


def _present_expected(
    attendances: DataFrame,
    sessions_spec: DataFrame,
    student_spec: DataFrame,
    extra: list[str],
) -> DataFrame:
    """Present pairs on the given sessions where the student is expected.

    ``sessions_spec`` has schedule_id, spec_id and ``extra`` columns;
    ``student_spec`` has student_id, spec_id. Marks are reduced per pair first, so
    the pair shuffle spreads a crowded session over many tasks, and the
    session join comes after it.
    """
    return (
        present_pairs(attendances)
        .join(sessions_spec.select("schedule_id", "spec_id", *extra), "schedule_id")
        .join(student_spec.select("student_id", "spec_id"), ["student_id", "spec_id"])
    )


def attendance_counts_planned(
    selected: DataFrame,
    students: DataFrame,
    groups: DataFrame,
    classes: DataFrame,
    courses: DataFrame,
    attendances: DataFrame,
) -> DataFrame:
    """student_id, attended, total over the selected sessions each student is expected at."""
    sel = joins.session_courses(selected, classes, courses).select("schedule_id", "spec_id")
    per_spec = sel.groupBy("spec_id").agg(F.count("*").alias("total"))
    sg = joins.student_groups(students, groups)
    total = sg.join(per_spec, "spec_id").select("student_id", "total")
    att = (
        _present_expected(attendances, sel, sg, [])
        .groupBy("student_id")
        .agg(F.count("*").alias("attended"))
    )
    return total.join(att, "student_id", "left").select(
        "student_id", F.coalesce("attended", F.lit(0)).cast("bigint").alias("attended"), F.col("total").cast("bigint")
    )


def attendance_counts_recorded(
    sessions: DataFrame, students: DataFrame, attendances: DataFrame
) -> DataFrame:
    """student_id, attended, total over pairs with a mark on the given sessions.

    total counts pairs with a mark; attended those whose earliest mark is true;
    a null presence counts in total only.
    """
    ids = sessions.select("schedule_id")
    marks = earliest_marks(attendances).join(ids, "schedule_id")
    marks = marks.join(students.select("student_id"), "student_id")
    return marks.groupBy("student_id").agg(
        F.count_if(F.col("presence")).alias("attended"), F.count("*").alias("total")
    )


def headcount_planned(
    schedule: DataFrame, classes: DataFrame, courses: DataFrame, groups: DataFrame, students: DataFrame
) -> DataFrame:
    """title, date, n: distinct students expected at sessions of each (title, start_time).

    A student has exactly one group, so the distinct students of a (title,
    date) are the sum of the sizes of its distinct groups: the shuffle carries
    (title, date, group) rows, not (student, session) rows.
    """
    tt = joins.group_timetable(schedule, classes, courses, groups).select(
        "title", F.col("start_time").alias("date"), "group_id"
    ).distinct()
    sizes = joins.group_sizes(students, groups).select("group_id", "students")
    return tt.join(sizes, "group_id").groupBy("title", "date").agg(
        F.sum("students").cast("bigint").alias("n")
    )


def headcount_actual(
    schedule: DataFrame,
    classes: DataFrame,
    courses: DataFrame,
    groups: DataFrame,
    students: DataFrame,
    attendances: DataFrame,
) -> DataFrame:
    """title, date, n: distinct students with a group present at sessions some group takes."""
    taken = joins.taken_sessions(schedule, classes, courses, groups).select(
        "schedule_id", "title", F.col("start_time").alias("date")
    )
    members = students.join(groups.select("group_id"), "group_id").select("student_id")
    present = present_pairs(attendances).join(members, "student_id").join(taken, "schedule_id")
    return present.groupBy("title", "date").agg(F.count_distinct("student_id").alias("n"))


def headcount_actual_approx(
    schedule: DataFrame,
    classes: DataFrame,
    courses: DataFrame,
    groups: DataFrame,
    students: DataFrame,
    attendances: DataFrame,
    rsd: float = 0.01,
) -> DataFrame:
    """As headcount_actual, with a HyperLogLog++ sketch (relative error ``rsd``) per group."""
    taken = joins.taken_sessions(schedule, classes, courses, groups).select(
        "schedule_id", "title", F.col("start_time").alias("date")
    )
    members = students.join(groups.select("group_id"), "group_id").select("student_id")
    present = present_pairs(attendances).join(members, "student_id").join(taken, "schedule_id")
    return present.groupBy("title", "date").agg(
        F.approx_count_distinct("student_id", rsd).cast("bigint").alias("n_approx")
    )


def special_sessions(
    schedule: DataFrame, classes: DataFrame, tag: str, type_: str | None = None
) -> DataFrame:
    """schedule_id, class_id, start_time, tag, type of sessions whose existing class matches."""
    cond = F.col("tag") == F.lit(tag)
    if type_ is not None:
        cond = cond & (F.col("type") == F.lit(type_))
    cl = classes.filter(cond).select("class_id", "tag", "type")
    return schedule.select("schedule_id", "class_id", "start_time").join(cl, "class_id").select(
        "schedule_id", "class_id", "start_time", "tag", "type"
    )


def session_hours(
    students: DataFrame,
    groups: DataFrame,
    schedule: DataFrame,
    classes: DataFrame,
    courses: DataFrame,
    attendances: DataFrame,
    tag: str,
    hours_per_session: int = HOURS_PER_SESSION,
) -> DataFrame:
    """student_id, course_id, planned_hours, attended_hours over sessions with the tag.

    Planned hours are counted once per (specialty, course) and fanned out to
    the specialty's students; attended hours come from present marks on those
    sessions where the student is expected.
    """
    sessions = joins.session_courses(schedule, classes, courses).filter(F.col("tag") == F.lit(tag))
    sess = sessions.select("schedule_id", "spec_id", "course_id")
    per_course = sess.groupBy("spec_id", "course_id").agg(F.count("*").alias("n"))
    sg = joins.student_groups(students, groups)
    planned = sg.join(per_course, "spec_id").select(
        "student_id", "course_id", (F.col("n") * hours_per_session).cast("bigint").alias("planned_hours")
    )
    att = (
        _present_expected(attendances, sess, sg, ["course_id"])
        .groupBy("student_id", "course_id")
        .agg((F.count("*") * hours_per_session).cast("bigint").alias("attended_hours"))
    )
    return joins.merge_planned_attended(planned, att, ["student_id", "course_id"])


def duration_hours(
    students: DataFrame,
    groups: DataFrame,
    courses: DataFrame,
    classes: DataFrame,
    tag: str,
    type_: str,
) -> DataFrame:
    """student_id, course_id, planned_hours = sum of duration div 60 over matching classes.

    Truncation is per class (90 minutes give 1). Null durations are skipped;
    the sum is null when every duration is null.
    """
    cl = classes.filter((F.col("tag") == F.lit(tag)) & (F.col("type") == F.lit(type_)))
    per_course = (
        cl.select("course_id", F.expr("duration div 60").alias("h"))
        .join(courses.select("course_id", "spec_id"), "course_id")
        .groupBy("spec_id", "course_id")
        .agg(F.sum("h").cast("bigint").alias("planned_hours"))
    )
    return joins.student_groups(students, groups).join(per_course, "spec_id").select(
        "student_id", "course_id", "planned_hours"
    )


def selected_session_count(selected: DataFrame) -> DataFrame:
    """One row: total_lectures = distinct schedule_ids of a selection, 0 if empty."""
    return selected.agg(F.count_distinct("schedule_id").cast("bigint").alias("total_lectures"))


def max_key(rows: DataFrame, key: str) -> DataFrame:
    """One row: max_id = the largest key, 0 for an empty table."""
    return rows.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("max_id"))


def bottom_k(rows: DataFrame, metric: str, key: str, k: int) -> DataFrame:
    """The k rows with the smallest ``metric`` (ties by smaller ``key``), with ``rank`` 1..k.

    The sort keeps k rows per task and merges them (a top-k, not a full
    sort); the numbering window then runs on those k rows only.
    """
    bottom = rows.orderBy(metric, key).limit(int(k))
    return bottom.withColumn("rank", F.row_number().over(Window.orderBy(metric, key)))
