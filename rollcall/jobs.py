"""Ready-to-run jobs: each takes (spark, root) and returns the result DataFrame.

``root`` is the folder holding the declared tables as ``<name>.parquet``.
Parameters take the reports' defaults; the library functions they call take
every parameter explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import aggregates, filters, graph, joins, marks, nested, sampling, search
from rollcall.plans import contacts, database, erasure, forecast, insights, reports, text_index, timetable
from rollcall.sources import exports
from rollcall.schemas import (
    DEFAULT_END,
    DEFAULT_START,
    DEFAULT_TERM,
    LECTURE,
    LOADER_MAX_HITS,
    REPORT_MAX_HITS,
    SPECIAL,
)
from rollcall.sources.tables import Tables, read_table

# Fixed report time for document outputs that must be reproducible.
AS_OF = "2024-01-01 00:00:00"
# Default course title text of the course audience reports ("fundamentals").
COURSE_TITLE = "основы"


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _searched(spark: SparkSession, root: str) -> Tables:
    """The tables with the stored text index of their materials, for jobs that start from a search term."""
    return Tables(spark, root, text_index.current_index(spark, root))


def _smallest_group(t) -> F.Column:
    return t.study_groups.agg(F.min("group_id")).scalar()


# -- reports --------------------------------------------------------------------


def low_attendance_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.low_attendance_report(_searched(spark, root))


def low_attendance_recorded(spark: SparkSession, root: str) -> DataFrame:
    return reports.low_attendance_recorded(_searched(spark, root))


def nest_attendance_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.nest_attendance_report(_searched(spark, root), as_of=AS_OF)


def course_audience_planned(spark: SparkSession, root: str) -> DataFrame:
    return reports.course_audience_planned(_t(spark, root), COURSE_TITLE)


def course_audience_actual(spark: SparkSession, root: str) -> DataFrame:
    return reports.course_audience_actual(_t(spark, root), COURSE_TITLE)


def group_hours_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.group_hours_report(t, _smallest_group(t))


def group_hours_by_duration(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.group_hours_by_duration(t, _smallest_group(t))


def group_hours_all(spark: SparkSession, root: str) -> DataFrame:
    return reports.group_hours_all(_t(spark, root))


def nest_group_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.nest_group_report(t, _smallest_group(t))


# -- search ----------------------------------------------------------------------


def text_match(spark: SparkSession, root: str) -> DataFrame:
    return search.text_match(read_table(spark, root, "materials"), DEFAULT_TERM)


def text_search_top_n(spark: SparkSession, root: str) -> DataFrame:
    t = _searched(spark, root)
    return search.text_search_top_n(t.materials, DEFAULT_TERM, 1000, t.text_index)


def matching_classes(spark: SparkSession, root: str) -> DataFrame:
    t = _searched(spark, root)
    return search.matching_classes(t.materials, DEFAULT_TERM, REPORT_MAX_HITS, t.text_index)


def matching_sessions_in_period(spark: SparkSession, root: str) -> DataFrame:
    return reports.matching_sessions_in_period(_searched(spark, root))


def selected_session_count(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.selected_session_count(reports.matching_sessions_in_period(_searched(spark, root)))


def sessions_in_period(spark: SparkSession, root: str) -> DataFrame:
    return reports.sessions_in_period(_t(spark, root), DEFAULT_START, DEFAULT_END)


def text_index_build(spark: SparkSession, root: str) -> DataFrame:
    """Write a new text index of the materials; return the stored postings."""
    from rollcall.sources import storage

    folder = storage.job_folder(spark, "text-index")
    text_index.build_index(read_table(spark, root, "materials"), folder)
    return text_index.read_index(spark, folder)[0]


# -- scans, filters and lookups ---------------------------------------------------


def typed_table_scan(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "classes")


def org_document_scan(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "org_documents")


def present_marks(spark: SparkSession, root: str) -> DataFrame:
    return marks.present_marks(read_table(spark, root, "attendances"))


def course_title_contains(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_contains_ci(read_table(spark, root, "courses"), "title", COURSE_TITLE)


def classes_by_year_semester(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_optional(read_table(spark, root, "classes"), 2023, 2, "")


def special_sessions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return aggregates.special_sessions(t.schedule, t.classes, SPECIAL, None)


def group_by_name(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return graph.namesake_groups(t.study_groups, _smallest_group(t))


def group_roster(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return graph.group_roster(t.study_groups, t.students, _smallest_group(t))


def max_key(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.max_key(read_table(spark, root, "classes"), "class_id")


# -- joins ----------------------------------------------------------------------------


def student_profiles(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return joins.student_profiles(t.students, t.study_groups, t.specialties)


def course_classes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return joins.course_classes(t.classes, t.courses)


def attendance_sessions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return joins.attendance_sessions(t.attendances, t.schedule)


def group_timetable(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return joins.group_timetable(t.schedule, t.classes, t.courses, t.study_groups)


def class_owner_groups(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return joins.class_owner_groups(t.classes, t.courses, t.study_groups)


def student_curriculum(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return joins.student_curriculum(t.students, t.study_groups, t.courses, t.classes)


def department_name_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    rows = t.specialties.select("spec_id", "dept_id")
    return nested.department_lookup(rows, t.org_documents, "dept_id").select("spec_id", "dept_id", "department")


def _planned(t) -> DataFrame:
    return joins.planned_sessions(t.students, t.study_groups, t.schedule, t.classes, t.courses)


def planned_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _planned(_t(spark, root))


def unrecorded_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return joins.unrecorded_pairs(_planned(t), t.attendances)


def student_session_grid(spark: SparkSession, root: str) -> DataFrame:
    """One group's students against one course's sessions: the smallest group and course with rows."""
    t = _t(spark, root)
    gid = t.students.filter(F.col("group_id").isNotNull()).agg(F.min("group_id")).scalar()
    sessions_of = t.schedule.select("schedule_id", "class_id").join(
        t.classes.select("class_id", "course_id"), "class_id"
    )
    cid = sessions_of.filter(F.col("course_id").isNotNull()).agg(F.min("course_id")).scalar()
    return joins.student_session_grid(
        t.students.filter(F.col("group_id") == gid), sessions_of.filter(F.col("course_id") == cid)
    )


# -- graph ------------------------------------------------------------------------------


def graph_vertices(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return graph.graph_vertices(t.study_groups, t.students, t.schedule, t.classes, t.courses)


def graph_edges(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return graph.graph_edges(t.study_groups, t.students, t.schedule, t.classes, t.courses, t.attendances)


def attendance_graph_all_sessions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return graph.attendance_graph_all_sessions(t.study_groups, t.students, t.schedule, t.attendances)


def planned_with_attendance(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return graph.planned_with_attendance(_planned(t), t.attendances)


def graph_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Write the six graph tables as new versions and return each element's row count."""
    from rollcall.sources import storage

    t = _t(spark, root)
    folder = storage.job_folder(spark, "graph")
    return write_graph(t, folder)


def write_graph(t, folder: str) -> DataFrame:
    """Replace the graph tables under folder; returns element, row_count of what was written."""
    from rollcall.sources import storage

    spark = t.students.sparkSession
    v = graph.graph_vertices(t.study_groups, t.students, t.schedule, t.classes, t.courses)
    e = graph.graph_edges(t.study_groups, t.students, t.schedule, t.classes, t.courses, t.attendances)
    parts = {
        "group": v.filter(F.col("label") == "Group").select("id", "name"),
        "student": v.filter(F.col("label") == "Student").select("id", "name"),
        "session": v.filter(F.col("label") == "Schedule").drop("label"),
        "belongs_to": e.filter(F.col("type") == "BELONGS_TO").select("src", "dst"),
        "has_schedule": e.filter(F.col("type") == "HAS_SCHEDULE").select("src", "dst"),
        "attended": e.filter(F.col("type") == "ATTENDED").select("src", "dst"),
    }
    for name, df in parts.items():
        storage.replace_table(df, f"{folder}/{name}")
    counts = None
    for name in parts:
        c = storage.read_current(spark, f"{folder}/{name}").agg(
            F.lit(name).alias("element"), F.count("*").alias("row_count")
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


# -- aggregates ---------------------------------------------------------------------------


def attendance_counts_planned(spark: SparkSession, root: str) -> DataFrame:
    t = _searched(spark, root)
    selected = reports.matching_sessions_in_period(t)
    return aggregates.attendance_counts_planned(
        selected, t.students, t.study_groups, t.classes, t.courses, t.attendances
    )


def attendance_counts_recorded(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    special = t.classes.filter(F.col("tag") == SPECIAL).select("class_id")
    sessions = joins.sessions_for_classes(t.schedule, special)
    return aggregates.attendance_counts_recorded(sessions, t.students, t.attendances)


def headcount_planned(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return aggregates.headcount_planned(t.schedule, t.classes, t.courses, t.study_groups, t.students)


def headcount_actual(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return aggregates.headcount_actual(
        t.schedule, t.classes, t.courses, t.study_groups, t.students, t.attendances
    )


def headcount_actual_approx(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return aggregates.headcount_actual_approx(
        t.schedule, t.classes, t.courses, t.study_groups, t.students, t.attendances
    )


def session_hours(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return aggregates.session_hours(
        t.students, t.study_groups, t.schedule, t.classes, t.courses, t.attendances, SPECIAL
    )


def duration_hours(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return aggregates.duration_hours(t.students, t.study_groups, t.courses, t.classes, SPECIAL, LECTURE)


def flatten_departments(spark: SparkSession, root: str) -> DataFrame:
    return nested.flatten_departments(read_table(spark, root, "org_documents"))


def department_names(spark: SparkSession, root: str) -> DataFrame:
    return nested.department_names(read_table(spark, root, "org_documents"))


# -- insights ---------------------------------------------------------------------------


def attendance_percent_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return insights.attendance_percent_quantiles(_t(spark, root))


def attendance_rate_by_course(spark: SparkSession, root: str) -> DataFrame:
    return insights.attendance_rate_by_course(_t(spark, root))


def department_attendance_summary(spark: SparkSession, root: str) -> DataFrame:
    return insights.department_attendance_summary(_t(spark, root))


def session_audience_gap(spark: SparkSession, root: str) -> DataFrame:
    return insights.session_audience_gap(_t(spark, root))


def off_timetable_attendance(spark: SparkSession, root: str) -> DataFrame:
    return insights.off_timetable_attendance(_t(spark, root))


def absence_streaks(spark: SparkSession, root: str) -> DataFrame:
    return insights.absence_streaks(_t(spark, root))


def mark_latency_by_department(spark: SparkSession, root: str) -> DataFrame:
    return insights.mark_latency_by_department(_t(spark, root))


def weekly_attendance_trend(spark: SparkSession, root: str) -> DataFrame:
    return insights.weekly_attendance_trend(_t(spark, root))


def classes_without_materials(spark: SparkSession, root: str) -> DataFrame:
    return insights.classes_without_materials(_t(spark, root))


def contact_tracing(spark: SparkSession, root: str) -> DataFrame:
    return contacts.contact_tracing(_t(spark, root))


def timetable_clashes(spark: SparkSession, root: str) -> DataFrame:
    return insights.timetable_clashes(_t(spark, root))


def ignored_corrections(spark: SparkSession, root: str) -> DataFrame:
    return insights.ignored_corrections(_t(spark, root))


def topic_attendance(spark: SparkSession, root: str) -> DataFrame:
    return insights.topic_attendance(_searched(spark, root))


def course_search_terms(spark: SparkSession, root: str) -> DataFrame:
    return insights.course_search_terms(_searched(spark, root))


def catch_up_sessions(spark: SparkSession, root: str) -> DataFrame:
    return timetable.catch_up_sessions(_t(spark, root))


def timetable_repair(spark: SparkSession, root: str) -> DataFrame:
    return timetable.timetable_repair(_t(spark, root))


def attendance_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Store the forecast, and beside it how it compares with the later marks; return the forecast."""
    from rollcall.sources import storage

    t, folder = _t(spark, root), storage.job_folder(spark, "forecast")
    storage.replace_table(forecast.attendance_forecast(t), f"{folder}/forecast")
    stored = storage.read_current(spark, f"{folder}/forecast")
    storage.replace_table(forecast.forecast_quality(t, stored), f"{folder}/quality")
    return stored


def group_namesakes(spark: SparkSession, root: str) -> DataFrame:
    return insights.group_namesakes(_t(spark, root))


def attendance_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return insights.attendance_quality_summary(_t(spark, root))


def org_document_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return insights.org_document_reconcile(_t(spark, root))


# -- sampling -------------------------------------------------------------------------------

SEED = 42


def expand_children(spark: SparkSession, root: str) -> DataFrame:
    return sampling.expand_children(read_table(spark, root, "study_groups"), "group_id", 3, 5, SEED)


def sample_per_key(spark: SparkSession, root: str) -> DataFrame:
    return sampling.sample_per_key(_planned(_t(spark, root)), 5, 20, SEED)


def fill_missing_attendance(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sampling.fill_missing_attendance(_planned(t), t.attendances, 0.35, SEED)


def stratified_top_up(spark: SparkSession, root: str) -> DataFrame:
    t = _searched(spark, root)
    classes = search.matching_classes(t.materials, DEFAULT_TERM, LOADER_MAX_HITS, t.text_index)
    sessions = joins.sessions_for_classes(t.schedule, classes)
    session_groups = joins.group_timetable(sessions, t.classes, t.courses, t.study_groups)
    return sampling.stratified_top_up(session_groups, t.students, t.attendances, 0.3, 0.6, SEED)


# -- loads, exports and streams -----------------------------------------------------------


def database_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all tables into a new store that keeps the database's constraints; return what became of their rows."""
    from rollcall.sources import storage

    return database.load_database(_t(spark, root), storage.job_folder(spark, "database"))


def student_erasure(spark: SparkSession, root: str, student_ids: DataFrame | None = None) -> DataFrame:
    """Erase students, by default all of groups of 2019, from new stores of personal data; return the rows erased from each."""
    t = _t(spark, root)
    if student_ids is None:
        student_ids = erasure.students_of_year(t.students, t.study_groups, 2019)
    return erasure.StudentStores(t).erase(student_ids)


def attendance_load(spark: SparkSession, root: str) -> DataFrame:
    """Load raw marks into the keyed attendance table; unknown ids go to a quarantine table."""
    from rollcall.sources import storage

    t = _t(spark, root)
    folder = storage.job_folder(spark, "attendance")
    load_attendance(t.attendances, t.students, t.schedule, folder)
    return storage.read_current(spark, f"{folder}/attendance")


def load_attendance(attendances: DataFrame, students: DataFrame, schedule: DataFrame, folder: str) -> None:
    """Quarantine marks with unknown ids and replace the keyed table with the earliest mark per pair.

    Both outputs are functions of the input alone and are committed as whole
    new versions, so a rerun, or a run after a stop, leaves the same table.
    """
    from rollcall.sources import storage

    storage.replace_table(marks.unknown_marks(attendances, students, schedule), f"{folder}/quarantine")
    storage.replace_table(marks.keyed_attendance(attendances, students, schedule), f"{folder}/attendance")


def _as_glob(path: str) -> str:
    """A glob naming the table's files, so a single-file table also reads as a stream source."""
    head, _, tail = path.rpartition("/")
    return f"{head}/{tail[:-1]}[{tail[-1]}]" if tail else path


def _streamed_marks(spark: SparkSession, root: str, label: str) -> DataFrame:
    """The mark table that the stream keeps, after every mark file now stored has gone through it."""
    from rollcall.sources import storage
    from rollcall.sources.tables import table_path
    from rollcall.streaming import marks as stream

    t = _t(spark, root)
    folder = storage.job_folder(spark, label)
    stream.run_marks_stream(spark, _as_glob(table_path(root, "attendances")), t.students, t.schedule, folder)
    stream.compact_mark_table(spark, f"{folder}/table")
    return stream.read_mark_table(spark, f"{folder}/table")


def attendance_marks_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the marks stream over the stored marks to completion; return the maintained table.

    Marks with an unknown student or session land in the run's quarantine
    folder; the per-batch output is folded into one compacted folder before
    it is read.
    """
    return _streamed_marks(spark, root, "marks-stream")


def headcount_actual_stream(spark: SparkSession, root: str) -> DataFrame:
    """Present students per session, counted from the mark table that the marks stream maintains."""
    from rollcall.streaming import marks as stream

    t = _t(spark, root)
    return stream.present_headcount(_streamed_marks(spark, root, "headcount-stream"), t.students, t.study_groups)


def key_value_export(spark: SparkSession, root: str) -> DataFrame:
    return exports.student_key_values(read_table(spark, root, "students"))


def report_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the nested attendance report as JSON text and read it back with its schema."""
    from rollcall.schemas import ATTENDANCE_REPORT_DOC
    from rollcall.sources import storage

    report = reports.nest_attendance_report(_searched(spark, root), as_of=AS_OF)
    path = storage.job_folder(spark, "report-json")
    exports.write_report_json(report, path)
    return exports.read_report_json(spark, path, ATTENDANCE_REPORT_DOC)
