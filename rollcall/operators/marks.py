"""Attendance marks: from raw, repeated marks to one mark per (student, session).

Raw marks repeat: exact copies, later re-marks with presence flipped, random
repeats. A pair's mark is its earliest-recorded row; among rows recorded at
the same instant presence true wins, then false, then null, then the earliest
date (nulls last).

The ordering is packed into one ``bigint`` (recorded_at in microseconds times
four plus the presence rank) so that the reduction is a plain ``min`` over a
fixed-width column: a hash aggregate with map-side partial aggregation, no
sort, no per-pair Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR = ["student_id", "schedule_id"]
_NO_DATE = 2**31 - 1


def presence_rank(presence: Column | str = "presence") -> Column:
    """0 for true, 1 for false, 2 for null."""
    p = F.col(presence) if isinstance(presence, str) else presence
    return F.when(p, F.lit(0)).when(~p, F.lit(1)).otherwise(F.lit(2))


def mark_order(recorded_at: str = "recorded_at", presence: str = "presence") -> Column:
    """Sort key of a mark: earlier first, then true, false, null."""
    return F.unix_micros(F.col(recorded_at)) * 4 + presence_rank(presence)


def presence_of(key: Column) -> Column:
    """The presence that a mark's sort key holds."""
    r = F.pmod(key, F.lit(4))
    return F.when(r == 0, F.lit(True)).when(r == 1, F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def earliest_marks(attendances: DataFrame) -> DataFrame:
    """One row per (student_id, schedule_id): the presence of its earliest mark."""
    return (
        attendances.select(*PAIR, mark_order().alias("_k"))
        .groupBy(*PAIR)
        .agg(F.min("_k").alias("_k"))
        .select(*PAIR, presence_of(F.col("_k")).alias("presence"))
    )


def earliest_marks_dated(attendances: DataFrame) -> DataFrame:
    """One row per pair with presence and date of its earliest mark (the keyed table).

    Date only breaks ties between marks recorded at the same instant with the
    same presence. Rows are first hash-partitioned by pair; both reductions
    below then run inside that one shuffle.
    """
    keyed = attendances.select(
        *PAIR,
        mark_order().alias("_k"),
        F.coalesce(F.unix_date(F.col("date")), F.lit(_NO_DATE)).alias("_d"),
    ).repartition(*PAIR)
    per_key = keyed.groupBy(*PAIR, "_k").agg(F.min("_d").alias("_d"))
    best = per_key.groupBy(*PAIR).agg(F.min("_k").alias("_k"), F.min_by("_d", "_k").alias("_d"))
    return best.select(
        *PAIR,
        presence_of(F.col("_k")).alias("presence"),
        F.when(F.col("_d") == _NO_DATE, F.lit(None).cast("date"))
        .otherwise(F.date_from_unix_date(F.col("_d").cast("int")))
        .alias("date"),
    )


def earliest_rows(attendances: DataFrame) -> DataFrame:
    """The whole earliest row of each pair, in the columns of ``attendances``."""
    keyed = attendances.select(*PAIR, mark_order().alias("_k"), F.coalesce(F.unix_date("date"), F.lit(_NO_DATE)).alias("_d")).repartition(*PAIR)
    dated = keyed.groupBy(*PAIR, "_k").agg(F.min("_d").alias("_d"))
    best = dated.groupBy(*PAIR).agg(F.min("_k").alias("_k"), F.min_by("_d", "_k").alias("_d"))
    return best.select(
        *PAIR,
        presence_of(F.col("_k")).alias("presence"),
        F.when(F.col("_d") != _NO_DATE, F.date_from_unix_date(F.col("_d").cast("int"))).alias("date"),
        F.timestamp_micros(F.shiftright("_k", 2)).alias("recorded_at"),
    )


def present_pairs(marks: DataFrame) -> DataFrame:
    """(student_id, schedule_id) of pairs whose earliest mark says present."""
    return earliest_marks(marks).filter(F.col("presence")).select(*PAIR)


def present_marks(attendances: DataFrame) -> DataFrame:
    """Raw marks with presence true, unchanged; false and null dropped."""
    return attendances.filter(F.col("presence"))


def known_marks(attendances: DataFrame, students: DataFrame, schedule: DataFrame) -> DataFrame:
    """Marks whose student and session both exist."""
    return attendances.join(students.select("student_id"), "student_id", "left_semi").join(
        schedule.select("schedule_id"), "schedule_id", "left_semi"
    ).select(*attendances.columns)


def _flag_unknown(rows: DataFrame, students: DataFrame, schedule: DataFrame) -> DataFrame:
    """Rows naming a missing student or session, with ``reason``, by lookups of both ids."""
    s = students.select("student_id", F.lit(True).alias("_s"))
    c = schedule.select("schedule_id", F.lit(True).alias("_c"))
    return (
        rows.join(s, "student_id", "left")
        .join(c, "schedule_id", "left")
        .filter(F.col("_s").isNull() | F.col("_c").isNull())
        .select(
            *rows.columns,
            F.when(F.col("_s").isNull(), F.lit("unknown_student"))
            .otherwise(F.lit("unknown_session"))
            .alias("reason"),
        )
    )


def unknown_marks(attendances: DataFrame, students: DataFrame, schedule: DataFrame) -> DataFrame:
    """Marks naming a student or a session that does not exist (the quarantine), with ``reason``.

    Whether a mark is unknown depends on its pair only, so the ids are looked
    up for the distinct pairs (spread by the pair hash, at most one row per
    student for a crowded session), and the raw marks of the few unknown
    pairs are then picked out by the pair key: no raw mark is shuffled by
    session.
    """
    bad = _flag_unknown(attendances.select(*PAIR).repartition(*PAIR).distinct(), students, schedule)
    return attendances.join(bad, PAIR).select(*attendances.columns, "reason")


def keyed_attendance(attendances: DataFrame, students: DataFrame, schedule: DataFrame) -> DataFrame:
    """The keyed attendance table: earliest mark per existing (student, session) pair.

    Marks are reduced per pair first and the much smaller result is checked
    against students and sessions; since a pair is known or unknown as a
    whole, this equals reducing the known marks, and no raw mark is shuffled
    by session.
    """
    return known_marks(earliest_marks_dated(attendances), students, schedule)
