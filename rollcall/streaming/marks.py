"""Streaming maintenance of the earliest mark per (student, session).

Marks arrive late, repeated and in any order. The stream keeps, in Spark's
checkpointed state store, the smallest mark key per pair (recorded_at, then
presence true, false, null, then date); each micro-batch writes the pairs
whose key changed to a new folder ``batch=<batch id>/<attempt>``. Nothing is
overwritten: a replay of a batch that already has a finished folder writes
nothing, and readers take one finished folder per batch id, so a restart
neither loses nor double counts. The table is the per-pair minimum over the
batch folders, which equals the batch load over every mark seen so far.

No mark is dropped for lateness: a re-mark months later must still lose to
the pair's first mark, so the state holds every pair ever seen and has no
watermark. Marks naming an unknown student or session go to a quarantine
folder, written the same way by a second, stateless query over the source.
Both look ids up per pair, not per mark, so a crowded session brings at most
one row per student to a lookup.

Batch folders accumulate, one per micro-batch. ``compact_mark_table`` folds
every finished folder into one ``compacted=<last batch id>/<attempt>`` folder; readers
take the newest finished compaction and only the batch folders after it.
Because the table is a per-pair minimum, overlaps and replays never change
it, and nothing has to be deleted for a compaction to take effect.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rollcall.operators.marks import PAIR, known_marks, mark_order, unknown_marks
from rollcall.schemas import TABLES
from rollcall.sources import storage

_NO_DATE = 2**31 - 1
# Added to day numbers so that every date Spark can hold (from year 1 on) is positive.
_DATE_OFFSET = 1_000_000
# The packed order key times this, plus the date key, fits a decimal(38, 0).
_DATE_SPAN = 10**10


def _packed_key() -> F.Column:
    dkey = F.coalesce(F.unix_date(F.col("date")) + F.lit(_DATE_OFFSET), F.lit(_NO_DATE)).cast("decimal(38,0)")
    return mark_order().cast("decimal(38,0)") * F.lit(_DATE_SPAN).cast("decimal(38,0)") + dkey


def read_marks_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw attendance marks as a stream over the Parquet files at path, with the declared schema.

    ``path`` is a folder or a glob; new files appearing there are new marks.
    """
    r = spark.readStream.schema(TABLES["attendances"])
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(files_per_trigger))
    return r.parquet(path)


def earliest_mark_updates(marks: DataFrame) -> DataFrame:
    """Streaming aggregate: the packed earliest key per pair (update mode)."""
    return marks.select(*PAIR, _packed_key().alias("k")).groupBy(*PAIR).agg(F.min("k").alias("k"))


def start_marks_stream(
    marks: DataFrame,
    students: DataFrame,
    schedule: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining the mark table at table_path; progress is kept at checkpoint_path."""
    updates = earliest_mark_updates(marks)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_once(known_marks(batch, students, schedule), table_path, "batch", batch_id)

    w = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_quarantine_stream(
    marks: DataFrame,
    students: DataFrame,
    schedule: DataFrame,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start writing marks with an unknown student or session, and the reason, to quarantine_path."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_once(unknown_marks(batch, students, schedule), quarantine_path, "batch", batch_id)

    w = marks.writeStream.outputMode("append").option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def run_marks_stream(
    spark: SparkSession,
    source: str,
    students: DataFrame,
    schedule: DataFrame,
    folder: str,
    files_per_trigger: int | None = None,
) -> None:
    """Process every mark file now at ``source`` into folder/table and folder/quarantine, then return.

    Each query keeps its progress under folder/checkpoint; calling again
    later processes only files that arrived since.
    """
    queries = [
        start_marks_stream(
            read_marks_stream(spark, source, files_per_trigger), students, schedule,
            f"{folder}/table", f"{folder}/checkpoint/table",
        ),
        start_quarantine_stream(
            read_marks_stream(spark, source, files_per_trigger), students, schedule,
            f"{folder}/quarantine", f"{folder}/checkpoint/quarantine",
        ),
    ]
    for q in queries:
        q.awaitTermination()


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Quarantined marks: the attendance columns and the reason."""
    schema = T.StructType([*TABLES["attendances"].fields, T.StructField("reason", T.StringType(), True)])
    folders = [f for _, f in sorted(finished_folders(spark, quarantine_path, "batch").items())]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


_KEY_SCHEMA = "student_id bigint, schedule_id bigint, k decimal(38,0)"


def _finished_attempt(spark: SparkSession, path: str) -> str | None:
    """The first folder under path whose write committed (``_SUCCESS``), if any."""
    for name in storage.list_names(spark, path):
        if storage.exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path}/{name}"
    return None


def finished_folders(spark: SparkSession, table_path: str, prefix: str) -> dict[int, str]:
    """Per id, one finished folder ``<prefix>=<id>/<attempt>`` under table_path (first by name).

    Folders of attempts that stopped part-way are ignored and never removed.
    """
    found: dict[int, str] = {}
    for name in storage.list_names(spark, table_path):
        head, _, ident = name.partition("=")
        if head == prefix and ident.isdigit():
            folder = _finished_attempt(spark, f"{table_path}/{name}")
            if folder is not None:
                found[int(ident)] = folder
    return found


def write_once(rows: DataFrame, table_path: str, prefix: str, ident: int) -> None:
    """Write rows as a new folder ``<prefix>=<ident>/<attempt>`` unless a finished one exists.

    Used for micro-batch output, whose replay after a restart carries the same
    rows. Only this id's folder is looked at, however many came before.
    """
    path = f"{table_path}/{prefix}={ident}"
    if _finished_attempt(rows.sparkSession, path) is None:
        rows.write.mode("errorifexists").parquet(f"{path}/{uuid.uuid4().hex[:12]}")


def _current_folders(spark: SparkSession, table_path: str) -> tuple[int | None, list[str]]:
    """(id of the newest finished compaction or None, folders that make up the table now)."""
    compacted = finished_folders(spark, table_path, "compacted")
    upto = max(compacted) if compacted else None
    folders = [compacted[upto]] if upto is not None else []
    folders += [f for b, f in sorted(finished_folders(spark, table_path, "batch").items()) if upto is None or b > upto]
    return upto, folders


def _min_keys(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], _KEY_SCHEMA)
    raw = spark.read.schema(_KEY_SCHEMA).parquet(*folders)
    return raw.groupBy(*PAIR).agg(F.min("k").alias("k"))


def compact_mark_table(spark: SparkSession, table_path: str) -> int | None:
    """Fold the finished folders into ``compacted=<last batch id>``; returns that id.

    Returns the current compaction's id when there is nothing new to fold,
    and None while the table has no finished folder.
    """
    upto, folders = _current_folders(spark, table_path)
    batches = finished_folders(spark, table_path, "batch")
    last = max(batches) if batches else None
    if last is None or (upto is not None and upto >= last):
        return upto
    write_once(_min_keys(spark, folders), table_path, "compacted", last)
    return last


def read_mark_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The keyed attendance table: student_id, schedule_id, presence, date.

    Reads the newest finished compaction and the finished batch folders after it.
    """
    _, folders = _current_folders(spark, table_path)
    best = _min_keys(spark, folders)
    order = F.floor(F.col("k") / F.lit(_DATE_SPAN)).cast("bigint")
    dkey = F.pmod(F.col("k"), F.lit(_DATE_SPAN).cast("decimal(38,0)")).cast("int")
    rank = F.pmod(order, F.lit(4))
    return best.select(
        *PAIR,
        F.when(rank == 0, F.lit(True)).when(rank == 1, F.lit(False)).otherwise(F.lit(None).cast("boolean")).alias("presence"),
        F.when(dkey == _NO_DATE, F.lit(None).cast("date")).otherwise(F.date_from_unix_date(dkey - F.lit(_DATE_OFFSET))).alias("date"),
    )


def present_headcount(mark_table: DataFrame, students: DataFrame, groups: DataFrame) -> DataFrame:
    """schedule_id, n: distinct existing students with an existing group present per session."""
    members = students.join(groups.select("group_id"), "group_id").select("student_id")
    return (
        mark_table.filter(F.col("presence"))
        .join(members, "student_id")
        .groupBy("schedule_id")
        .agg(F.count("*").alias("n"))
    )
