"""Repeatable sampling and expansion.

Every draw is a hash of a seed, a purpose label and the row's keys
(``rollcall.functions.uniform``), so the same seed gives the same rows under
any partitioning, task order or retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.expressions import uniform
from rollcall.operators.marks import PAIR


def draw_int(seed: int, purpose: str, lo: int, hi: int, *keys: Column | str) -> Column:
    """An integer in [lo, hi] drawn from the seed and keys."""
    return (F.lit(lo) + F.floor(uniform(seed, purpose, *keys) * (hi - lo + 1))).cast("int")


def expand_children(parents: DataFrame, key: str, lo: int, hi: int, seed: int) -> DataFrame:
    """(key, ordinal) rows: between lo and hi children per parent, ordinals 1..k."""
    k = draw_int(seed, "children", lo, hi, key)
    return parents.select(key, F.explode(F.sequence(F.lit(1), k)).alias("ordinal"))


def presence_probability(student_id: Column | str = "student_id") -> Column:
    """Chance a drawn mark is present: 0.55 + 0.07 * (student_id mod 5)."""
    s = F.col(student_id) if isinstance(student_id, str) else student_id
    return F.lit(0.55) + F.lit(0.07) * F.pmod(s, F.lit(5))


def draw_presence(seed: int) -> Column:
    return uniform(seed, "presence", *PAIR) < presence_probability()


def sample_per_key(pairs: DataFrame, lo: int, hi: int, seed: int) -> DataFrame:
    """Per student, min(k, candidates) distinct candidate sessions, k drawn in [lo, hi].

    Candidates are ranked by a hash of the seed and the pair; each student's
    candidates are ranked within the student's own window partition. The
    literal bound ``hi`` next to the drawn k lets Spark keep only the first
    ``hi`` candidates per student in each task before the shuffle, so the
    shuffle carries at most ``hi`` rows per student and task, not every pair.
    """
    k = draw_int(seed, "per-key", lo, hi, "student_id")
    w = Window.partitionBy("student_id").orderBy(uniform(seed, "pick", *PAIR), "schedule_id")
    picked = (
        pairs.select(*PAIR)
        .withColumn("_rn", F.row_number().over(w))
        .filter((F.col("_rn") <= F.lit(int(hi))) & (F.col("_rn") <= k))
    )
    return picked.select(*PAIR, draw_presence(seed).alias("presence"))


def fill_missing_attendance(
    pairs: DataFrame, attendances: DataFrame, fraction: float, seed: int
) -> DataFrame:
    """Drawn marks for a fraction of the pairs that have no mark; existing rows untouched."""
    missing = pairs.select(*PAIR).join(attendances.select(*PAIR), PAIR, "left_anti")
    kept = missing.filter(uniform(seed, "fill", *PAIR) < F.lit(float(fraction)))
    return kept.select(*PAIR, draw_presence(seed).alias("presence"))


def stratified_top_up(
    session_groups: DataFrame,
    students: DataFrame,
    attendances: DataFrame,
    min_share: float,
    max_share: float,
    seed: int,
) -> DataFrame:
    """Mark a drawn share of each (session, expected group)'s students present.

    ``session_groups`` holds (schedule_id, group_id). For each, share is drawn
    in [min_share, max_share] and max(1, floor(n * share)) of the group's n
    students are chosen (never more than n). Chosen pairs that already have a
    mark are left out; groups without students add nothing.
    """
    members = students.select("student_id", "group_id")
    sizes = members.groupBy("group_id").agg(F.count("*").alias("_n"))
    share = F.lit(float(min_share)) + uniform(seed, "share", "schedule_id", "group_id") * F.lit(
        float(max_share - min_share)
    )
    quota = F.least(F.greatest(F.lit(1), F.floor(F.col("_n") * share)), F.col("_n"))
    sg = session_groups.select("schedule_id", "group_id").join(sizes, "group_id").withColumn(
        "_quota", quota
    )
    cand = sg.join(members, "group_id")
    w = Window.partitionBy("schedule_id", "group_id").orderBy(
        uniform(seed, "top-up", "schedule_id", "student_id"), "student_id"
    )
    chosen = cand.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= F.col("_quota"))
    return chosen.select(*PAIR).join(attendances.select(*PAIR), PAIR, "left_anti").select(
        *PAIR, F.lit(True).alias("presence")
    )
