"""The attendance graph, projected from the tables as vertex and edge DataFrames.

Vertices: Group (every group), Student (students whose group exists) and
Schedule (sessions some group takes). Edges: BELONGS_TO student to group,
HAS_SCHEDULE group to session, ATTENDED student to session where the pair's
earliest mark says present. Every pattern the reports walk has at most three
edges, so patterns are plain equi-joins; no graph library is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators import joins
from rollcall.operators.marks import present_pairs

EDGE_COLUMNS = ["type", "src", "dst"]


def graph_vertices(
    groups: DataFrame,
    students: DataFrame,
    schedule: DataFrame,
    classes: DataFrame,
    courses: DataFrame,
) -> DataFrame:
    """label, id, name, date, duration, course_id, course_title, tag (null where not a session)."""
    nul = {
        "date": F.lit(None).cast("date"),
        "duration": F.lit(None).cast("int"),
        "course_id": F.lit(None).cast("bigint"),
        "course_title": F.lit(None).cast("string"),
        "tag": F.lit(None).cast("string"),
    }
    g = groups.select(F.lit("Group").alias("label"), F.col("group_id").alias("id"), "name", *[v.alias(k) for k, v in nul.items()])
    s = students.join(groups.select("group_id"), "group_id", "left_semi").select(
        F.lit("Student").alias("label"),
        F.col("student_id").alias("id"),
        F.col("full_name").alias("name"),
        *[v.alias(k) for k, v in nul.items()],
    )
    c = joins.taken_sessions(schedule, classes, courses, groups).select(
        F.lit("Schedule").alias("label"),
        F.col("schedule_id").alias("id"),
        F.col("title").alias("name"),
        F.col("start_time").alias("date"),
        "duration",
        "course_id",
        "course_title",
        "tag",
    )
    return g.unionByName(s).unionByName(c)


def belongs_to(students: DataFrame, groups: DataFrame, label: str = "BELONGS_TO") -> DataFrame:
    return students.join(groups.select("group_id"), "group_id").select(
        F.lit(label).alias("type"), F.col("student_id").alias("src"), F.col("group_id").alias("dst")
    )


def has_schedule(
    schedule: DataFrame, classes: DataFrame, courses: DataFrame, groups: DataFrame
) -> DataFrame:
    return joins.group_timetable(schedule, classes, courses, groups).select(
        F.lit("HAS_SCHEDULE").alias("type"),
        F.col("group_id").alias("src"),
        F.col("schedule_id").alias("dst"),
    )


def attended(
    attendances: DataFrame, student_vertices: DataFrame, session_vertices: DataFrame
) -> DataFrame:
    """ATTENDED edges: present earliest marks whose student and session are vertices.

    Marks are reduced to one row per pair first; the vertex checks are then
    joins against unique keys.
    """
    return (
        present_pairs(attendances)
        .join(student_vertices.select("student_id"), "student_id")
        .join(session_vertices.select("schedule_id"), "schedule_id")
        .select(F.lit("ATTENDED").alias("type"), F.col("student_id").alias("src"), F.col("schedule_id").alias("dst"))
    )


def graph_edges(
    groups: DataFrame,
    students: DataFrame,
    schedule: DataFrame,
    classes: DataFrame,
    courses: DataFrame,
    attendances: DataFrame,
) -> DataFrame:
    """type, src, dst for BELONGS_TO, HAS_SCHEDULE and ATTENDED, each edge once."""
    student_v = students.join(groups.select("group_id"), "group_id", "left_semi")
    session_v = joins.taken_sessions(schedule, classes, courses, groups)
    return (
        belongs_to(students, groups)
        .unionByName(has_schedule(schedule, classes, courses, groups))
        .unionByName(attended(attendances, student_v, session_v))
    )


def attendance_graph_all_sessions(
    groups: DataFrame, students: DataFrame, schedule: DataFrame, attendances: DataFrame
) -> DataFrame:
    """Variant projection: MEMBER_OF and ATTENDED edges, every existing session a vertex."""
    student_v = students.join(groups.select("group_id"), "group_id", "left_semi")
    return belongs_to(students, groups, "MEMBER_OF").unionByName(
        attended(attendances, student_v, schedule)
    )


def namesake_groups(groups: DataFrame, group_id) -> DataFrame:
    """Every group whose name equals exactly the name of ``group_id`` (none for a null name).

    ``group_id`` is a value or a scalar Column.
    """
    gid = group_id if isinstance(group_id, Column) else F.lit(group_id)
    target = groups.filter(F.col("group_id") == gid).select("name")
    return groups.join(target, "name", "left_semi").select(*groups.columns)


def group_roster(groups: DataFrame, students: DataFrame, group_id) -> DataFrame:
    """student_id, student_name of the students of a group and its same-named groups."""
    return students.join(
        namesake_groups(groups, group_id).select("group_id"), "group_id", "left_semi"
    ).select("student_id", F.col("full_name").alias("student_name"))


def planned_with_attendance(planned: DataFrame, attendances: DataFrame) -> DataFrame:
    """Planned pairs flagged attended when the pair's earliest mark says present."""
    present = present_pairs(attendances).withColumn("_p", F.lit(True))
    return planned.join(present, ["student_id", "schedule_id"], "left").select(
        "student_id", "group_id", "schedule_id", F.coalesce("_p", F.lit(False)).alias("attended")
    )
