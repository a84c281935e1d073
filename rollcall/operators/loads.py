"""Keyed, idempotent loads: insert-if-absent, upsert, dense new keys, derived rows.

Plain Parquet has no MERGE. The merges here return the merged DataFrame; their
``load_`` forms change a stored table and cost the size of the batch and of the
data files it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.expressions import topic, uniform
from rollcall.operators.marks import PAIR, presence_rank
from rollcall.operators.sizing import checkpointed
from rollcall.sources import storage

# Words the generated material texts draw from (Russian): introduction,
# fundamentals, practice, theory, example, lab.
MATERIAL_KEYWORDS = ["введение", "основы", "практика", "теория", "пример", "лабораторная"]

# Sentence pieces of a generated material (Russian): "<title>. This is an
# automatically generated material — <k1> <k2> on the topic «<topic>». It
# contains examples, exercises and explanations."
MATERIAL_TEMPLATE = (
    ". Это автоматически сгенерированный материал — ",
    " по теме «",
    "». Содержит примеры, задачи и пояснения.",
)

# monotonically_increasing_id puts the partition index above this many low bits.
_ROW_BITS = 33


def first_per_key(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key by ``order`` (one shuffle by key, sort within key)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def absent_rows(target: DataFrame, batch: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first batch row of each key the target lacks, with the target's columns."""
    new = first_per_key(batch.join(target.select(*keys), keys, "left_anti"), keys, order)
    return new.select(*target.columns)


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Target rows unchanged, plus the first batch row of each key the target lacks."""
    return target.unionByName(absent_rows(target, batch, keys, order))


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Target rows whose key the batch lacks, plus the last batch row of each batch key."""
    last = first_per_key(batch, keys, order)
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(last.select(*target.columns))


def earliest_first() -> list[Column]:
    """Mark order for 'first mark wins': earliest recorded_at, then true, false, null."""
    return [F.col("recorded_at").asc(), presence_rank().asc(), F.col("date").asc_nulls_last()]


def latest_first() -> list[Column]:
    """Mark order for 'last mark wins': latest recorded_at, then true, false, null."""
    return [F.col("recorded_at").desc(), presence_rank().asc(), F.col("date").asc_nulls_last()]


def insert_marks_if_absent(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Keyed attendance merge where stored pairs win and the earliest batch mark fills the rest."""
    return insert_if_absent(target.select(*PAIR, "presence", "date"), batch, PAIR, earliest_first())


def upsert_marks(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Keyed attendance merge where each batch pair's latest mark replaces the stored row."""
    return upsert_by_key(target.select(*PAIR, "presence", "date"), batch, PAIR, latest_first())


def load_absent_marks(path: str, batch: DataFrame) -> None:
    """insert_marks_if_absent on the stored table at path: appends the new pairs only."""
    stored = storage.read_current(batch.sparkSession, path)
    storage.insert_rows(path, absent_rows(stored, batch, PAIR, earliest_first()))


def load_latest_marks(path: str, batch: DataFrame) -> None:
    """upsert_marks on the stored table at path; a rerun with the same batch changes nothing."""
    last = first_per_key(batch.repartition(*PAIR), PAIR, latest_first())
    storage.upsert_rows(path, last.select(*PAIR, "presence", "date"), PAIR)


def dense_positions(rows: DataFrame, order: str, name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n in ascending ``order`` (a unique, non-null column).

    Rows are range-partitioned on ``order`` (Spark samples the column, so the
    ranges hold about equally many rows whatever the spread of the values)
    and sorted inside each range. Each row's index inside its range comes
    from ``monotonically_increasing_id``; a running sum over the per-range
    row counts (one row per range) gives each range's offset. No step sorts
    all rows in one task.

    The ranged rows are written once to the checkpoint folder and both the
    counts and the numbering read that copy: two separate range shuffles
    could sample different bounds when the input's row order is not fixed
    (as after a shuffle). Since ``order`` is unique, the numbering is the
    same on every run and retry.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(
        rows.repartitionByRange(n, F.col(order))
        .sortWithinPartitions(order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
    )
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    # One row per range: the running sum and the broadcast are bounded by n.
    offsets = sizes.select(
        "_part",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_off"),
    )
    index = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + index + F.lit(1)).cast("bigint"))
        .drop("_part", "_mid", "_off")
    )


def assign_keys(stored: DataFrame, batch: DataFrame, key: str, order: str) -> DataFrame:
    """Batch rows with ``new_id`` = largest stored key (0 if none) + position in ``order``."""
    base = stored.agg(F.coalesce(F.max(key), F.lit(0)).alias("m")).select("m").scalar()
    return dense_positions(batch, order, "_pos").withColumn(
        "new_id", (base + F.col("_pos")).cast("bigint")
    ).drop("_pos")


def schedule_rows(classes: DataFrame) -> DataFrame:
    """The derived session of each class row carrying its new ``schedule_id``: title and date copied."""
    return classes.select(
        "schedule_id",
        "title",
        F.col("date").alias("start_time"),
        F.col("date").alias("end_time"),
        "class_id",
    )


def derive_schedule(new_classes: DataFrame, stored_schedule: DataFrame) -> DataFrame:
    """One session per new class in class_id order: next schedule_id, class title, class date."""
    keyed = assign_keys(stored_schedule, new_classes, "schedule_id", "class_id")
    return schedule_rows(keyed.withColumnRenamed("new_id", "schedule_id"))


def material_content(title: Column, k1: Column, k2: Column) -> Column:
    """The generated text of a material; null when the title is null."""
    a, b, c = MATERIAL_TEMPLATE
    return F.concat(title, F.lit(a), k1, F.lit(" "), k2, F.lit(b), topic(title), F.lit(c))


def draw_keyword(seed: int, purpose: str, key: Column) -> Column:
    words = F.array(*[F.lit(w) for w in MATERIAL_KEYWORDS])
    i = F.floor(uniform(seed, purpose, key) * len(MATERIAL_KEYWORDS)).cast("int") + 1
    return F.element_at(words, i)


def material_rows(classes: DataFrame, seed: int) -> DataFrame:
    """The generated material of each class row carrying its new ``material_id``.

    The two keywords are drawn from the seed and the class_id, so a rerun
    writes the same text.
    """
    k1 = draw_keyword(seed, "material-k1", F.col("class_id"))
    k2 = draw_keyword(seed, "material-k2", F.col("class_id"))
    return classes.select(
        "material_id",
        "title",
        material_content(F.col("title"), k1, k2).alias("content"),
        "class_id",
    )


def derive_materials(new_classes: DataFrame, stored_materials: DataFrame, seed: int) -> DataFrame:
    """One generated material per new class in class_id order, keywords drawn from the seed."""
    keyed = assign_keys(stored_materials, new_classes, "material_id", "class_id")
    return material_rows(keyed.withColumnRenamed("new_id", "material_id"), seed)
