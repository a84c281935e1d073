"""Help with a full timetable: days to catch up on missed sessions, and new days for sessions that don't fit.

Both answers depend on a specialty's timetable, not on single students, so they
are worked out per specialty and day. What is gathered per title or specialty
are days of the calendar, whose number doesn't grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators import joins
from rollcall.operators.marks import PAIR, present_pairs


def _catch_ups(t) -> DataFrame:
    """schedule_id, spec_id, catch_up_id, catch_up_date for every session of a specialty."""
    sessions = joins.session_courses(t.schedule, t.classes, t.courses).select("schedule_id", "spec_id", "title", "start_time")
    busy = sessions.groupBy("spec_id").agg(F.collect_set("start_time").alias("busy"))
    offers = (
        t.schedule.where("title is not null and start_time is not null")
        .groupBy("title", "start_time").agg(F.min("schedule_id").alias("id"))
        .groupBy("title").agg(F.array_sort(F.collect_list(F.struct("start_time", "id"))).alias("offers"))
    )
    suits = lambda o: (o["start_time"] > F.col("start_time")) & ~F.array_contains("busy", o["start_time"])
    found = (
        sessions.select("spec_id", "title", "start_time").distinct()
        .join(busy, "spec_id").join(offers, "title")
        .select("spec_id", "title", "start_time", F.get(F.filter("offers", suits), F.lit(0)).alias("next"))
    )
    return sessions.join(found, ["spec_id", "title", "start_time"], "left").select(
        "schedule_id", "spec_id", F.col("next.id").alias("catch_up_id"), F.col("next.start_time").alias("catch_up_date")
    )


def catch_up_sessions(t) -> DataFrame:
    """student_id, schedule_id, catch_up_id, catch_up_date for every expected session that a student missed.

    The session to attend instead is the next one with the same title on a
    day when the student's specialty has no session; null if there is none.
    """
    expected = joins.student_groups(t.students, t.study_groups).select("student_id", "spec_id").join(_catch_ups(t), "spec_id")
    return expected.join(present_pairs(t.attendances), PAIR, "left_anti").select(*PAIR, "catch_up_id", "catch_up_date")


def timetable_repair(t) -> DataFrame:
    """schedule_id, spec_id, old_date, new_date of the sessions that a specialty's day can't hold.

    Sessions with the smallest ids stay. The others wait in line, by old day
    and id, and each later day serves as many as it has slots left. With
    running sums of slots and arrivals, the number served by the end of a day
    is known without walking through the line, so the place in line gives the
    new day. It is null when no day is left.
    """
    days = t.teaching_days.groupBy("date").agg(F.max("slots").alias("slots")).where("date is not null and slots is not null")
    in_day = Window.partitionBy("spec_id", "date").orderBy("schedule_id")
    sessions = (
        joins.taken_sessions(t.schedule, t.classes, t.courses, t.study_groups)
        .select("schedule_id", "spec_id", F.col("start_time").alias("date"))
        .join(days, "date")
        .withColumn("moves", F.row_number().over(in_day) > F.col("slots"))
    )
    line = Window.partitionBy("spec_id").orderBy("date", "schedule_id")
    moving = sessions.where("moves").select("schedule_id", "spec_id", "date", F.row_number().over(line).alias("place"))

    planned = sessions.groupBy("spec_id", "date").agg(F.count_if(~F.col("moves")).alias("stay"), F.count_if("moves").alias("leave"))
    calendar = days.agg(F.collect_list(F.struct("date", "slots"))).scalar()
    first = moving.groupBy("spec_id").agg(F.min("date").alias("first"))
    later = (
        first.withColumn("calendar", calendar)
        .select("spec_id", "first", F.inline("calendar"))
        .where(F.col("date") >= F.col("first"))
    )
    until = Window.partitionBy("spec_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("spec_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    served = (
        later.join(planned, ["spec_id", "date"], "left")
        .withColumn("free", F.sum(F.col("slots") - F.coalesce("stay", F.lit(0))).over(until))
        .withColumn("waiting", F.coalesce(F.sum(F.coalesce("leave", F.lit(0))).over(before), F.lit(0)))
        .withColumn("served", F.col("free") + F.least(F.lit(0), F.min(F.col("waiting") - F.col("free")).over(until)))
        .withColumn("earlier", F.coalesce(F.lag("served").over(Window.partitionBy("spec_id").orderBy("date")), F.lit(0)))
        .where("served > earlier")
        .select("spec_id", F.col("date").alias("new_date"), F.explode(F.sequence(F.col("earlier") + 1, F.col("served"))).alias("place"))
    )
    return moving.join(served, ["spec_id", "place"], "left").select("schedule_id", "spec_id", F.col("date").alias("old_date"), "new_date")
