"""Properties of the reports over the stored tables, including the table copy with odd rows."""

import pytest
from pyspark.sql import functions as F

from rollcall import jobs
from rollcall.plans import insights, reports
from rollcall.plans.tableset import TableSet
from rollcall.schemas import TABLES
from rollcall.sources.tables import Tables
from tests.compare import multiset

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_percentages_lie_between_0_and_100(spark, root):
    for name in ["low_attendance_report", "low_attendance_recorded", "attendance_rate_by_course",
                 "weekly_attendance_trend", "department_attendance_summary"]:
        df = getattr(jobs, name)(spark, root)
        bad = df.filter((F.col("attendance_percent") < 0) | (F.col("attendance_percent") > 100)).count()
        assert bad == 0, name


def test_attended_never_exceeds_planned(spark, root):
    assert jobs.attendance_counts_planned(spark, root).filter(F.col("attended") > F.col("total")).count() == 0
    assert jobs.session_hours(spark, root).filter(F.col("attended_hours") > F.col("planned_hours")).count() == 0
    assert jobs.group_hours_all(spark, root).filter(F.col("attended_hours") > F.col("planned_hours")).count() == 0
    for name in ["attendance_rate_by_course", "weekly_attendance_trend", "department_attendance_summary"]:
        assert getattr(jobs, name)(spark, root).filter(F.col("attended") > F.col("planned")).count() == 0, name
    streaks = jobs.absence_streaks(spark, root)
    assert streaks.filter(
        (F.col("attended") > F.col("expected"))
        | (F.col("longest_absence_run") > F.col("expected") - F.col("attended"))
        | (F.col("trailing_absence_run") > F.col("longest_absence_run"))
    ).count() == 0


def test_repartitioning_the_inputs_changes_nothing(spark, root):
    stored = Tables(spark, root)
    shuffled = TableSet(**{name: stored.table(name).repartition(7) for name in TABLES})
    single = TableSet(**{name: stored.table(name).coalesce(1) for name in TABLES})
    for build in [
        reports.low_attendance_report,
        reports.low_attendance_recorded,
        lambda t: reports.course_audience_planned(t, "основы"),
        lambda t: reports.course_audience_actual(t, "основы"),
        reports.group_hours_all,
        insights.absence_streaks,
        insights.mark_latency_by_department,
    ]:
        want = multiset(build(stored).collect())
        assert multiset(build(shuffled).collect()) == want
        assert multiset(build(single).collect()) == want
