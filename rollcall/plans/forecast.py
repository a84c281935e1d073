"""How likely each student is to attend each coming session, learned from the marks known at a cut in time.

Students differ in how often they attend far more than courses or groups do.
The model is a beta distribution of attendance rates over students, and its
mean and spread are estimated from all students' counts before the cut. A
student's probability is the expected rate given the student's own counts:
close to the own share for a student with a long record, close to the mean
for one with a short record or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators import aggregates, joins
from rollcall.operators.marks import present_pairs

CUT = "2024-07-01"


def _instant(cut: str):
    return F.to_timestamp(F.lit(f"{cut} 00:00:00+00:00"))


def _past(t, cut: str) -> DataFrame:
    """student_id, attended, total over expected sessions before the cut, by marks recorded before it."""
    sessions = t.schedule.where(F.col("start_time") < F.to_date(F.lit(cut)))
    known = t.attendances.where(F.col("recorded_at") < _instant(cut))
    return aggregates.attendance_counts_planned(sessions, t.students, t.study_groups, t.classes, t.courses, known)


def fit(counts: DataFrame) -> DataFrame:
    """One row: the mean attendance rate, and how many sessions of a student's own record weigh as much as it.

    The more the students' shares differ beyond what chance explains, the
    smaller the weight. Without any record the mean is one half.
    """
    mean = F.coalesce(F.sum("attended") / F.sum("total"), F.lit(0.5))
    # Sums over students of total * (share - mean)**2, written with sums that need no earlier pass.
    spread = F.sum(F.col("attended") * F.col("attended") / F.col("total")) - F.sum("attended") * F.sum("attended") / F.sum("total")
    sums = counts.where("total > 0").agg(mean.alias("mean"), spread.alias("spread"), F.count("*").alias("students"), F.sum("total").alias("sessions"))
    excess = F.try_divide(F.try_divide("spread", F.col("mean") * (1 - F.col("mean"))) - F.col("students"), F.col("sessions") - F.col("students"))
    alike = F.least(F.greatest(F.coalesce(excess, F.lit(0.0)), F.lit(1e-6)), F.lit(0.999))
    return sums.select("mean", (1 / alike - 1).alias("weight"))


def attendance_forecast(t, cut: str = CUT) -> DataFrame:
    """student_id, schedule_id, probability for every expected pair with a session on or after the cut.

    Marks recorded on or after the cut have no influence.
    """
    past = _past(t, cut)
    model = fit(past).agg(F.struct(F.first("mean").alias("mean"), F.first("weight").alias("weight")).alias("m")).scalar()
    rates = t.students.select("student_id").join(past, "student_id", "left").select(
        "student_id",
        ((F.coalesce("attended", F.lit(0)) + model["mean"] * model["weight"]) / (F.coalesce("total", F.lit(0)) + model["weight"])).alias("probability"),
    )
    coming = t.schedule.where(F.col("start_time") >= F.to_date(F.lit(cut)))
    sessions = joins.session_courses(coming, t.classes, t.courses).select("schedule_id", "spec_id")
    expected = joins.student_groups(t.students, t.study_groups).join(rates, "student_id")
    return expected.join(sessions, "spec_id").select("student_id", "schedule_id", "probability")


def forecast_quality(t, forecast: DataFrame, cut: str = CUT) -> DataFrame:
    """One row: pairs, error and constant_error.

    The errors are mean squared differences from what all marks, later ones
    included, say: of the forecast, and of the share attended before the cut given to every pair.
    """
    came = present_pairs(t.attendances).withColumn("came", F.lit(1))
    share = _past(t, cut).agg(F.coalesce(F.sum("attended") / F.sum("total"), F.lit(0.5))).scalar()
    outcome = F.coalesce("came", F.lit(0))
    judged = forecast.join(came, ["student_id", "schedule_id"], "left").select((F.col("probability") - outcome).alias("off"), (share - outcome).alias("constant_off"))
    squared = lambda c: F.avg(F.col(c) * F.col(c))
    return judged.agg(F.count("*").alias("pairs"), squared("off").alias("error"), squared("constant_off").alias("constant_error"))
