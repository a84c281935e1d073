"""Jobs without a SQL statement: exact round trips, rebuilt tables and approximate answers
checked against exact ones."""

import bisect

import pytest
from pyspark.sql import functions as F

from rollcall import jobs
from rollcall.plans import insights, reports
from rollcall.schemas import ATTENDANCE_REPORT_DOC
from rollcall.sources import exports, storage
from rollcall.sources.tables import Tables
from tests.fixture import table_set


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_json_round_trip_is_exact(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    want = reports.nest_attendance_report(Tables(spark, root), as_of=jobs.AS_OF).collect()
    assert jobs.report_json_roundtrip(spark, root).collect() == want


def test_round_trip_keeps_empty_lists_and_nulls(spark):
    # Made-up student rows: one without a name or code.
    t = table_set(spark)
    t = t.replace(students=t.students.withColumn(
        "full_name", F.when(F.col("student_id") == 3, F.lit(None)).otherwise(F.col("full_name"))
    ).withColumn("code", F.when(F.col("student_id") == 3, F.lit(None)).otherwise(F.col("code"))))
    for term in ["введение", "no such word"]:
        report = reports.nest_attendance_report(t, term=term, as_of="2024-03-01 12:30:45.123456")
        path = f"{storage.job_folder(spark, 'test-json')}/report"
        exports.write_report_json(report, path)
        back = exports.read_report_json(spark, path, ATTENDANCE_REPORT_DOC)
        assert back.collect() == report.collect()
    assert back.collect()[0].students == []


def test_graph_rebuild_writes_the_projection_and_replaces_it(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    t = Tables(spark, root)
    folder = storage.job_folder(spark, "test-graph")
    first = {r.element: r.row_count for r in jobs.write_graph(t, folder).collect()}
    again = {r.element: r.row_count for r in jobs.write_graph(t, folder).collect()}
    assert again == first
    v = jobs.graph_vertices(spark, root).groupBy("label").count().collect()
    e = jobs.graph_edges(spark, root).groupBy("type").count().collect()
    labels = {"Group": "group", "Student": "student", "Schedule": "session"}
    types = {"BELONGS_TO": "belongs_to", "HAS_SCHEDULE": "has_schedule", "ATTENDED": "attended"}
    want = {labels[r.label]: r["count"] for r in v} | {types[r.type]: r["count"] for r in e}
    assert first == want


@pytest.fixture(scope="module")
def bigger(data_dir):
    return f"{data_dir}/sf0.01"


def test_approximate_headcount_is_within_its_error(spark, bigger):
    exact = {(r.title, r.date): r.n for r in jobs.headcount_actual(spark, bigger).collect()}
    approx = {(r.title, r.date): r.n_approx for r in jobs.headcount_actual_approx(spark, bigger).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        allowed = 1 if n < 20 else 0.05 * n
        assert abs(approx[k] - n) <= allowed, (k, n, approx[k])


def test_percent_quartiles_are_within_one_percent_of_rank(spark, bigger):
    t = Tables(spark, bigger)
    p = sorted(
        100.0 * r.attended / r.total for r in insights.student_planned_counts(t).collect()
    )
    n = len(p)
    q = insights.attendance_percent_quantiles(t).collect()[0]
    for frac, value in [(0.25, q.q25), (0.5, q.q50), (0.75, q.q75)]:
        lo, hi = bisect.bisect_left(p, value), bisect.bisect_right(p, value)
        target = frac * n
        distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
        assert distance <= 0.01 * n, (frac, value, lo, hi, target)
