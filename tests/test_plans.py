"""Plan shape of the jobs over stored tables: built-in functions only, no all-pairs joins,
filters and column selections reaching the Parquet scan."""

import contextlib
import io
import re

import pytest

from rollcall import jobs

READ_ONLY_JOBS = [
    "low_attendance_report",
    "low_attendance_recorded",
    "nest_attendance_report",
    "course_audience_planned",
    "course_audience_actual",
    "group_hours_report",
    "group_hours_by_duration",
    "group_hours_all",
    "nest_group_report",
    "text_search_top_n",
    "matching_sessions_in_period",
    "headcount_planned",
    "headcount_actual",
    "session_hours",
    "duration_hours",
    "attendance_counts_planned",
    "attendance_counts_recorded",
    "planned_with_attendance",
    "graph_edges",
    "attendance_rate_by_course",
    "department_attendance_summary",
    "session_audience_gap",
    "absence_streaks",
    "mark_latency_by_department",
    "weekly_attendance_trend",
    "sample_per_key",
    "fill_missing_attendance",
    "stratified_top_up",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def scans(text: str) -> list[str]:
    """The detail blocks of the Parquet scans in a formatted plan."""
    return re.findall(r"\(\d+\) Scan parquet.*?(?=\n\n)", text, re.S)


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_udf_and_no_all_pairs_join(spark, root, name):
    text = plan_text(getattr(jobs, name)(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, f"{name} plans {node}"


def test_period_filter_reaches_the_schedule_scan(spark, root):
    text = plan_text(jobs.sessions_in_period(spark, root))
    (scan,) = [s for s in scans(text) if "schedule.parquet" in s]
    pushed = re.search(r"PushedFilters: \[(.*)\]", scan).group(1)
    assert "GreaterThanOrEqual(start_time,2023-09-01)" in pushed
    assert "LessThanOrEqual(start_time,2023-10-16)" in pushed


def test_year_and_semester_filter_reaches_the_classes_scan(spark, root):
    text = plan_text(jobs.classes_by_year_semester(spark, root))
    (scan,) = [s for s in scans(text) if "classes.parquet" in s]
    pushed = re.search(r"PushedFilters: \[(.*)\]", scan).group(1)
    assert "GreaterThanOrEqual(date,2023-07-01)" in pushed
    assert "LessThanOrEqual(date,2023-12-31)" in pushed


def test_marks_scan_reads_only_the_columns_it_needs(spark, root):
    text = plan_text(jobs.low_attendance_report(spark, root))
    marks = [s for s in scans(text) if "attendances.parquet" in s]
    assert marks
    for scan in marks:
        schema = re.search(r"ReadSchema: (struct<.*>)", scan).group(1)
        assert "date:" not in schema
        assert "student_id" in schema and "recorded_at" in schema


def test_the_only_cross_product_is_the_requested_grid(spark, root):
    text = plan_text(jobs.student_session_grid(spark, root))
    assert "CartesianProduct" in text or "BroadcastNestedLoopJoin" in text


def test_indexed_search_reads_only_the_term_postings(spark, root):
    from rollcall.plans import reports, text_index
    from rollcall.sources import storage
    from rollcall.sources.tables import Tables

    folder = storage.job_folder(spark, "test-plan-index")
    text_index.build_index(Tables(spark, root).materials, folder)
    t = Tables(spark, root, index=folder)
    selected = reports.matching_sessions_in_period(t)
    assert sorted(selected.collect()) == sorted(reports.matching_sessions_in_period(Tables(spark, root)).collect())
    text = plan_text(selected)
    postings = [s for s in scans(text) if "postings" in s]
    assert postings and all("In(token" in s or "EqualTo(token" in s for s in postings)
    assert not [s for s in scans(text) if "materials.parquet" in s]


def first_exchanges_above(text: str, table: str) -> list[str]:
    """Partitioning of the nearest exchange above each scan of ``table`` in a formatted plan."""
    tree = text.split("\n\n\n")[0].splitlines()
    nodes = []
    for line in tree:
        m = re.search(r"(\w[\w ]*?) \((\d+)\)\s*$", line)
        if m:
            nodes.append((m.start(1), m.group(1).strip(), m.group(2)))
    details = dict(re.findall(r"\n\((\d+)\) (.*?)(?=\n\n)", text, re.S))
    found = []
    for i, (col, name, num) in enumerate(nodes):
        if name == "Scan parquet" and f"{table}.parquet" in details.get(num, ""):
            depth = col
            for pcol, pname, pnum in reversed(nodes[:i]):
                if pcol < depth:
                    depth = pcol
                    if pname == "Exchange":
                        found.append(re.search(r"Arguments: (\w+\([^)]*\))", details[pnum]).group(1))
                        break
    return found


@pytest.mark.parametrize("name", ["attendance_load_plan", "quarantine_plan"])
def test_raw_marks_are_never_shuffled_by_session_alone(spark, root, name):
    from rollcall.operators import marks
    from rollcall.sources.tables import Tables

    t = Tables(spark, root)
    build = marks.keyed_attendance if name == "attendance_load_plan" else marks.unknown_marks
    # Without automatic broadcasts, every join the planner would shuffle at scale shuffles here too.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        exchanges = first_exchanges_above(plan_text(build(t.attendances, t.students, t.schedule)), "attendances")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert exchanges
    for partitioning in exchanges:
        assert "student_id" in partitioning and "schedule_id" in partitioning, partitioning


def test_quality_summary_reads_the_marks_twice(spark, root):
    df = jobs.attendance_quality_summary(spark, root)
    df.collect()
    text = plan_text(df)
    columns = {re.search(r"ReadSchema: .*", s).group() for s in scans(text) if "attendances.parquet" in s}
    assert len(columns) == 2
    assert "ReusedSubquery" in text
