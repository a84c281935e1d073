"""The attendance reports.

* ``low_attendance_report``: the k students who attend least among period
  sessions whose class has a material matching a term, with profiles.
* ``low_attendance_recorded``: the variant ranking over recorded marks.
* ``course_audience_planned`` / ``course_audience_actual``: expected and actual
  distinct audience per class of courses whose title contains a text.
* ``group_hours_report`` / ``group_hours_by_duration`` / ``group_hours_all``:
  planned and attended hours per student and course for a group.
* ``nest_attendance_report`` / ``nest_group_report``: the document forms.

An empty selection gives an empty, typed result rather than an error.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.expressions import attendance_percent, iso_date, share
from rollcall.operators import aggregates, joins, nested, search
from rollcall.operators.filters import filter_contains_ci, filter_optional, filter_period
from rollcall.operators.graph import namesake_groups
from rollcall.operators.marks import present_pairs
from rollcall.schemas import (
    DEFAULT_END,
    DEFAULT_K,
    DEFAULT_START,
    DEFAULT_TERM,
    HOURS_PER_SESSION,
    LECTURE,
    REPORT_MAX_HITS,
    SPECIAL,
)
from rollcall.sources.storage import shuffle_tasks

REPORT_COLUMNS = [
    "student_id",
    "code",
    "full_name",
    "group",
    "specialty",
    "department",
    "attendance_percent",
    "total_lectures",
]
HOURS_COLUMNS = [
    "group_id",
    "group_name",
    "student_id",
    "student_name",
    "course_id",
    "course_title",
    "planned_hours",
    "attended_hours",
]


def _lit_or_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


# -- selection --------------------------------------------------------------


def matching_sessions_in_period(
    t, term: str = DEFAULT_TERM, start: str = DEFAULT_START, end: str = DEFAULT_END,
    max_hits: int | None = REPORT_MAX_HITS,
) -> DataFrame:
    """Sessions starting in [start, end] whose class has one of the capped term hits.

    When the table set carries a stored text index (``text_index``), the hits
    come from its postings instead of from tokenising every material.
    """
    classes = search.matching_classes(t.materials, term, max_hits, getattr(t, "text_index", None))
    schedule = t.schedule
    return filter_period(schedule, start, end).join(classes, "class_id", "left_semi").select(*schedule.columns)


def sessions_in_period(t, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return filter_period(t.schedule, start, end)


# -- ranking ----------------------------------------------------------------


def _profiles(t, ids: DataFrame | None = None) -> DataFrame:
    """student_id, code, full_name, group, specialty, department of profiled students.

    A student is profiled when the group and its specialty exist; department
    is looked up in the organisation documents by the specialty's dept_id.
    ``ids``, when given, is a small student_id frame the students are cut to
    first, with a broadcast semi-join.
    """
    students = t.students if ids is None else t.students.join(F.broadcast(ids), "student_id", "left_semi")
    prof = joins.student_profiles(students, t.study_groups, t.specialties)
    prof = nested.department_lookup(prof, t.org_documents, "dept_id")
    return prof.select(
        "student_id", "code", "full_name", F.col("group_name").alias("group"), "specialty", "department"
    )


def _rank_bottom_k(counts: DataFrame, t, k: int) -> DataFrame:
    """The k lowest unrounded shares (ties by student_id) with rank and profile.

    The sort keeps k rows per task and merges them (a top-k, not a full sort);
    profiles are looked up for those k rows only: the k ids are broadcast to
    cut the students table where it is scanned, so no profile table is
    shuffled. Students without a profile get "" in every
    text column.
    """
    scored = counts.select(
        "student_id",
        share("attended", "total").alias("_share"),
        attendance_percent("attended", "total").alias("attendance_percent"),
    )
    ranked = aggregates.bottom_k(scored, "_share", "student_id", k)
    # At most k ids: a broadcast bounded by the ranking size.
    prof = _profiles(t, ranked.select("student_id")).withColumn("_found", F.lit(True))
    out = ranked.join(prof, "student_id", "left")
    text = ["code", "full_name", "group", "specialty", "department"]
    return out.select(
        "rank",
        "student_id",
        *[
            F.when(F.col("_found").isNull(), F.lit("")).otherwise(F.col(c)).alias(c)
            for c in text
        ],
        "attendance_percent",
    )


def low_attendance_ranking(
    t, term: str = DEFAULT_TERM, start: str = DEFAULT_START, end: str = DEFAULT_END,
    k: int = DEFAULT_K, max_hits: int | None = REPORT_MAX_HITS,
) -> tuple[DataFrame, DataFrame]:
    """(ranked rows, one-row total_lectures) of the planned low-attendance ranking."""
    selected = matching_sessions_in_period(t, term, start, end, max_hits)
    counts = aggregates.attendance_counts_planned(
        selected, t.students, t.study_groups, t.classes, t.courses, t.attendances
    )
    return _rank_bottom_k(counts, t, k), aggregates.selected_session_count(selected)


def low_attendance_report(
    t, term: str = DEFAULT_TERM, start: str = DEFAULT_START, end: str = DEFAULT_END,
    k: int = DEFAULT_K, max_hits: int | None = REPORT_MAX_HITS,
) -> DataFrame:
    """The k students with the lowest share of attended planned sessions, with profiles.

    Sessions: those starting in [start, end] whose class has a material among
    the ``max_hits`` best BM25 hits for ``term``. planned counts the selected
    sessions a student is expected at, attended those whose earliest mark is
    present. total_lectures is the number of selected sessions.
    """
    ranked, total = low_attendance_ranking(t, term, start, end, k, max_hits)
    return ranked.orderBy("rank").select(
        *REPORT_COLUMNS[:-1], total.select("total_lectures").scalar().alias("total_lectures")
    )


def low_attendance_recorded(
    t, term: str = DEFAULT_TERM, start: str = DEFAULT_START, end: str = DEFAULT_END,
    k: int = DEFAULT_K, max_hits: int | None = REPORT_MAX_HITS,
) -> DataFrame:
    """Variant ranking over recorded marks.

    Selected classes: hit classes with a session starting in the period. Every
    session of a selected class counts, even outside the period. Per existing
    student with a mark there: total = pairs with a mark, attended = present
    ones. total_lectures is the number of selected classes.
    """
    in_period = matching_sessions_in_period(t, term, start, end, max_hits)
    sel_classes = in_period.select("class_id").distinct()
    sessions = joins.sessions_for_classes(t.schedule, sel_classes)
    counts = aggregates.attendance_counts_recorded(sessions, t.students, t.attendances)
    # Every selected class has a session in the period, so the classes of the
    # session set are exactly the selected ones.
    total = sessions.agg(F.count_distinct("class_id").cast("bigint").alias("total_lectures"))
    ranked = _rank_bottom_k(counts, t, k)
    return ranked.orderBy("rank").select(
        *REPORT_COLUMNS[:-1], total.select("total_lectures").scalar().alias("total_lectures")
    )


def nest_attendance_report(
    t, term: str = DEFAULT_TERM, start: str = DEFAULT_START, end: str = DEFAULT_END,
    k: int = DEFAULT_K, as_of: _dt.datetime | str | None = None,
    max_hits: int | None = REPORT_MAX_HITS,
) -> DataFrame:
    """The planned ranking as one document: term, period, students, total_lectures, timestamp."""
    ranked, total = low_attendance_ranking(t, term, start, end, k, max_hits)
    return nested.nest_attendance_report(ranked, total, term, start, end, as_of)


# -- course audience ----------------------------------------------------------


def matching_course_classes(
    t, course_title: str, year: int | None = None, semester: int | None = None,
    requirements: str | None = None,
) -> DataFrame:
    """Classes of courses whose title contains ``course_title``, with the optional filters."""
    courses = filter_contains_ci(t.courses, "title", course_title).select(
        "course_id", F.col("title").alias("course_title")
    )
    classes = filter_optional(t.classes, year, semester, requirements)
    return classes.join(courses, "course_id")


def _audience(classes: DataFrame, counts: DataFrame, name: str) -> DataFrame:
    out = joins.join_on_title_date(classes, counts, name)
    return out.select(
        "course_title",
        F.col("title").alias("class_title"),
        "tag",
        "type",
        iso_date("date").alias("date"),
        "duration",
        "requirements",
        name,
    )


def _sessions_like(t, classes: DataFrame) -> DataFrame:
    """Sessions sharing (title, start_time) with one of the classes."""
    keys = classes.select("title", F.col("date").alias("start_time")).distinct()
    return t.schedule.join(keys, ["title", "start_time"], "left_semi")


def course_audience_planned(
    t, course_title: str, year: int | None = None, semester: int | None = None,
    requirements: str | None = None,
) -> DataFrame:
    """Per matching class: distinct students expected at sessions sharing its title and date.

    Sessions are matched on (title, date), not on class id, so sessions of
    other classes with the same title and date pool their audience, and a
    renamed or moved session is missed. 0 when none.
    """
    classes = matching_course_classes(t, course_title, year, semester, requirements)
    counts = aggregates.headcount_planned(
        _sessions_like(t, classes), t.classes, t.courses, t.study_groups, t.students
    )
    return _audience(classes, counts, "student_count_planned")


def course_audience_actual(
    t, course_title: str, year: int | None = None, semester: int | None = None,
    requirements: str | None = None,
) -> DataFrame:
    """Per matching class: distinct students of any group present at sessions sharing its title and date.

    Marks are reduced per pair before they meet the sessions.
    """
    classes = matching_course_classes(t, course_title, year, semester, requirements)
    sessions = _sessions_like(t, classes)
    counts = aggregates.headcount_actual(
        sessions, t.classes, t.courses, t.study_groups, t.students, t.attendances
    )
    return _audience(classes, counts, "student_count")


# -- group hours ----------------------------------------------------------------


def _restrict_marks(t, students: DataFrame) -> DataFrame:
    """Marks of the given students, so that only theirs are reduced."""
    return t.attendances.join(students.select("student_id"), "student_id", "left_semi")


def group_hours_report(
    t, group_id: int | Column, tag: str = SPECIAL, hours_per_session: int = HOURS_PER_SESSION
) -> DataFrame:
    """Planned and attended hours per student and course for a group and its namesakes.

    The group's name selects every group with exactly that name; their
    students are reported under the requested group_id, over sessions whose
    class has the tag, at ``hours_per_session`` per session.
    """
    gid = _lit_or_col(group_id)
    groups = t.study_groups
    same = namesake_groups(groups, gid)
    members = t.students.join(same.select("group_id"), "group_id", "left_semi")
    hours = aggregates.session_hours(
        members, groups, t.schedule, t.classes, t.courses, _restrict_marks(t, members), tag,
        hours_per_session,
    )
    name = groups.filter(F.col("group_id") == gid).select("name").scalar()
    return (
        hours.join(members.select("student_id", F.col("full_name").alias("student_name")), "student_id")
        .join(t.courses.select("course_id", F.col("title").alias("course_title")), "course_id")
        .select(
            gid.cast("bigint").alias("group_id"),
            name.alias("group_name"),
            "student_id",
            "student_name",
            "course_id",
            "course_title",
            "planned_hours",
            "attended_hours",
        )
    )


def group_hours_by_duration(
    t, group_id: int | Column, tag: str = SPECIAL, type_: str = LECTURE,
    hours_per_session: int = HOURS_PER_SESSION,
) -> DataFrame:
    """Variant group hours for one group's own students.

    planned_hours: sum over the group's curriculum classes with the tag and
    type (scheduled or not) of duration div 60. attended_hours:
    ``hours_per_session`` per session of those classes whose earliest mark is
    present, 0 if none; it may exceed planned_hours.
    """
    gid = _lit_or_col(group_id)
    groups = t.study_groups
    members = t.students.filter(F.col("group_id") == gid)
    planned = aggregates.duration_hours(members, groups, t.courses, t.classes, tag, type_)
    cls = t.classes.filter((F.col("tag") == F.lit(tag)) & (F.col("type") == F.lit(type_))).select(
        "class_id", "course_id"
    )
    sessions = t.schedule.select("schedule_id", "class_id").join(cls, "class_id")
    att = (
        present_pairs(_restrict_marks(t, members))
        .join(sessions, "schedule_id")
        .groupBy("student_id", "course_id")
        .agg((F.count("*") * hours_per_session).cast("bigint").alias("attended_hours"))
    )
    rows = joins.merge_planned_attended(planned, att, ["student_id", "course_id"])
    name = groups.filter(F.col("group_id") == gid).select("name").scalar()
    return (
        rows.join(members.select("student_id", F.col("full_name").alias("student_name")), "student_id")
        .join(t.courses.select("course_id", F.col("title").alias("course_title")), "course_id")
        .select(
            gid.cast("bigint").alias("group_id"),
            name.alias("group_name"),
            "student_id",
            "student_name",
            "course_id",
            "course_title",
            "planned_hours",
            "attended_hours",
        )
    )


def group_hours_all(
    t, tag: str = SPECIAL, hours_per_session: int = HOURS_PER_SESSION
) -> DataFrame:
    """The group hours report of every group with a name, in one pass.

    Hours are computed once per (student, course) and get all their texts; each
    row is then repeated under every group sharing the student's group name.
    That join comes last and produces exactly the output rows. These can be
    far more than the rows they come from, so the latter are dealt out evenly
    before instead of being put together into few tasks by their own size.
    """
    groups = t.study_groups
    hours = aggregates.session_hours(
        t.students, groups, t.schedule, t.classes, t.courses, t.attendances, tag, hours_per_session
    )
    named = t.students.join(groups.select("group_id", "name"), "group_id").filter(
        F.col("name").isNotNull()
    ).select("student_id", F.col("full_name").alias("student_name"), "name")
    report_groups = groups.filter(F.col("name").isNotNull()).select(
        "group_id", F.col("name").alias("group_name"), F.col("name")
    )
    return (
        hours.join(named, "student_id")
        .join(t.courses.select("course_id", F.col("title").alias("course_title")), "course_id")
        .repartition(shuffle_tasks(hours), "student_id", "course_id")
        .join(report_groups, "name")
        .select(*HOURS_COLUMNS)
    )


def nest_group_report(
    t, group_id: int | Column, tag: str = SPECIAL, hours_per_session: int = HOURS_PER_SESSION
) -> DataFrame:
    """The group hours report as one document: students, each with their courses."""
    return nested.nest_group_report(group_hours_report(t, group_id, tag, hours_per_session))
