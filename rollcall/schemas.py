"""Declared schemas of the attendance tables and the literals the reports test.

Every table is read with these schemas, never with inferred ones, so a file
whose columns drift is caught at read time instead of turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Class types, class tags and the default search term, as stored in the data
# (Russian): lecture, seminar, lab; special, general; "introduction".
LECTURE = "Лекция"
SEMINAR = "Семинар"
LAB = "Лабораторная"
SPECIAL = "специальная"
GENERAL = "общая"
DEFAULT_TERM = "введение"

# Period and ranking size of the low-attendance report, and the search hit caps
# of the report (1,000) and of the attendance top-up loader (10,000).
DEFAULT_START = "2023-09-01"
DEFAULT_END = "2023-10-16"
DEFAULT_K = 10
REPORT_MAX_HITS = 1000
LOADER_MAX_HITS = 10000

# Hours credited per timetable session in the group hours report.
HOURS_PER_SESSION = 2

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()
B = T.BooleanType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DEPARTMENT_DOC = _struct(("department_id", L), ("name", S), ("head", S), ("phone", S))
INSTITUTE_DOC = _struct(
    ("institute_id", L), ("name", S), ("departments", T.ArrayType(DEPARTMENT_DOC, True))
)

TABLES: dict[str, T.StructType] = {
    "universities": _struct(("university_id", L), ("name", S)),
    "institutes": _struct(("institute_id", L), ("name", S), ("university_id", L)),
    "departments": _struct(
        ("dept_id", L), ("name", S), ("head", S), ("phone", S), ("institute_id", L)
    ),
    "org_documents": _struct(
        ("university_id", L), ("name", S), ("institutes", T.ArrayType(INSTITUTE_DOC, True))
    ),
    "specialties": _struct(("spec_id", L), ("name", S), ("code", S), ("dept_id", L)),
    "courses": _struct(("course_id", L), ("title", S), ("spec_id", L)),
    "study_groups": _struct(("group_id", L), ("name", S), ("year", I), ("spec_id", L)),
    "students": _struct(("student_id", L), ("full_name", S), ("code", S), ("group_id", L)),
    "classes": _struct(
        ("class_id", L),
        ("type", S),
        ("title", S),
        ("requirements", S),
        ("date", D),
        ("duration", I),
        ("tag", S),
        ("course_id", L),
    ),
    "schedule": _struct(
        ("schedule_id", L), ("title", S), ("start_time", D), ("end_time", D), ("class_id", L)
    ),
    "materials": _struct(("material_id", L), ("title", S), ("content", S), ("class_id", L)),
    "teaching_days": _struct(("day_id", L), ("date", D), ("slots", I)),
    "attendances": _struct(
        ("student_id", L),
        ("schedule_id", L),
        ("presence", B),
        ("date", D),
        ("recorded_at", TS),
    ),
}

# The keyed attendance table: one row per (student_id, schedule_id).
KEYED_ATTENDANCE = _struct(
    ("student_id", L), ("schedule_id", L), ("presence", B), ("date", D)
)

# One ranked student of the low-attendance report, and the report document.
RANKED_STUDENT = _struct(
    ("rank", I),
    ("student_id", L),
    ("code", S),
    ("full_name", S),
    ("group", S),
    ("specialty", S),
    ("department", S),
    ("attendance_percent", T.DoubleType()),
)
ATTENDANCE_REPORT_DOC = _struct(
    ("term", S),
    ("period", _struct(("start", D), ("end", D))),
    ("students", T.ArrayType(RANKED_STUDENT, True)),
    ("total_lectures", L),
    ("timestamp", T.TimestampNTZType()),
)


def ddl(name: str) -> str:
    """The Spark DDL string of a declared table."""
    return TABLES[name].simpleString()[len("struct<") : -1]
