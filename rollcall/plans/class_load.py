"""Loading a batch of new classes with their derived session and material.

Each batch row carries a ``source_id`` that identifies it across reruns. The
load runs in two steps:

1. Rows whose source_id has no key yet get consecutive class, session and
   material ids after the stored maxima, numbered in source_id order, and
   the key map (source_id, class_id, schedule_id, material_id) is committed.
2. For every keyed row of the batch, each of the classes, schedule and
   materials tables, and the text index, gets the rows it does not hold yet.

Step 2 runs on every call, so a run stopped anywhere, even between two
appends, is finished by the next run with the same batch, and re-running a
finished batch adds nothing. The text index is kept as postings plus a
document table; postings depend on their own material only, so appending
the new materials' postings gives the same index as a rebuild, without
re-reading every stored text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import loads, search
from rollcall.operators.sizing import checkpointed
from rollcall.schemas import TABLES
from rollcall.sources import storage

KEY_MAP = "class_keys"
KEY_SCHEMA = "source_id bigint, class_id bigint, schedule_id bigint, material_id bigint"
POSTINGS = "text_index"
INDEX_DOCUMENTS = "text_index_documents"
POSTINGS_SCHEMA = "token string, material_id bigint, class_id bigint, tf bigint, doc_len bigint"
DOCUMENTS_SCHEMA = "material_id bigint, class_id bigint, doc_len bigint"


def _current(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    path = f"{folder}/{name}"
    if storage.current_version(spark, path) == 0:
        return spark.createDataFrame([], schema)
    return storage.read_current(spark, path, schema)


def _stored_max(spark: SparkSession, folder: str, name: str, key: str):
    return _current(spark, folder, name, TABLES[name]).agg(F.coalesce(F.max(key), F.lit(0))).scalar()


def new_keys(spark: SparkSession, folder: str, new: DataFrame) -> DataFrame:
    """Key rows for batch rows without a key: each id is its table's stored maximum + position."""
    pos = loads.dense_positions(new.select("source_id"), "source_id", "_pos")
    return pos.select(
        "source_id",
        (_stored_max(spark, folder, "classes", "class_id") + F.col("_pos")).cast("bigint").alias("class_id"),
        (_stored_max(spark, folder, "schedule", "schedule_id") + F.col("_pos")).cast("bigint").alias("schedule_id"),
        (_stored_max(spark, folder, "materials", "material_id") + F.col("_pos")).cast("bigint").alias("material_id"),
    )


def _missing(spark: SparkSession, folder: str, name: str, schema, rows: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` the stored table at folder/name does not hold.

    The batch's keys form one range at the top of the table, so the stored
    table is scanned for its key column inside the range's literal bounds:
    the filter reaches the Parquet scan and files of older loads are skipped.
    The bounds come from one aggregate row.
    """
    lo, hi = rows.agg(F.min(key), F.max(key)).first()
    if lo is None:
        return rows.filter(F.lit(False))
    stored = _current(spark, folder, name, schema).select(key).filter(F.col(key).between(lo, hi))
    return rows.join(stored, key, "left_anti")


def _append_if_any(df: DataFrame, path: str) -> None:
    if not df.isEmpty():
        storage.append_table(df, path)


def load_class_batch(spark: SparkSession, folder: str, batch: DataFrame, seed: int) -> DataFrame:
    """Load ``batch`` (source_id plus the class columns except class_id) into the tables under folder.

    source_id must be unique within the batch. Loads into one folder run one
    at a time: two concurrent loads would read the same stored maxima, and
    the second commit of the same table version fails rather than
    overwriting the first.

    Returns the key map of the whole batch: source_id, class_id, schedule_id, material_id.
    """
    keys = _current(spark, folder, KEY_MAP, KEY_SCHEMA)
    new = batch.join(keys.select("source_id"), "source_id", "left_anti")
    if not new.isEmpty():
        storage.append_table(new_keys(spark, folder, new), f"{folder}/{KEY_MAP}")

    # Read by every step below: computed once and written to the checkpoint folder.
    keyed = checkpointed(_current(spark, folder, KEY_MAP, KEY_SCHEMA).join(batch, "source_id"))
    classes = keyed.select(*TABLES["classes"].names)
    _append_if_any(
        _missing(spark, folder, "classes", TABLES["classes"], classes, "class_id"), f"{folder}/classes"
    )
    sessions = loads.schedule_rows(keyed)
    _append_if_any(
        _missing(spark, folder, "schedule", TABLES["schedule"], sessions, "schedule_id"), f"{folder}/schedule"
    )
    materials = loads.material_rows(keyed, seed)
    _append_if_any(
        _missing(spark, folder, "materials", TABLES["materials"], materials, "material_id"),
        f"{folder}/materials",
    )
    append_to_text_index(spark, folder, materials)
    return _current(spark, folder, KEY_MAP, KEY_SCHEMA).join(batch.select("source_id"), "source_id", "left_semi")


def append_to_text_index(spark: SparkSession, folder: str, materials: DataFrame) -> None:
    """Add the postings, then the document rows, of materials the index lacks.

    Each is checked on its own table, so postings committed by a run stopped
    before its document rows are not added twice. Readers take postings of
    materials with a committed document row only.
    """
    unposted = _missing(spark, folder, POSTINGS, POSTINGS_SCHEMA, materials, "material_id")
    _append_if_any(search.text_index(unposted), f"{folder}/{POSTINGS}")
    undocumented = _missing(spark, folder, INDEX_DOCUMENTS, DOCUMENTS_SCHEMA, materials, "material_id")
    _append_if_any(search.index_documents(undocumented), f"{folder}/{INDEX_DOCUMENTS}")


def read_text_index(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(postings, documents) of the index under folder, postings cut to committed documents."""
    docs = _current(spark, folder, INDEX_DOCUMENTS, DOCUMENTS_SCHEMA)
    postings = _current(spark, folder, POSTINGS, POSTINGS_SCHEMA)
    return postings.join(docs.select("material_id"), "material_id", "left_semi").select(*postings.columns), docs


def store_tables(folder: str, **tables: DataFrame) -> None:
    """Commit DataFrames as the starting tables under folder; materials are indexed too."""
    for name, df in tables.items():
        storage.replace_table(df, f"{folder}/{name}")
    if "materials" in tables:
        spark = tables["materials"].sparkSession
        stored = storage.read_current(spark, f"{folder}/materials", TABLES["materials"])
        storage.replace_table(search.text_index(stored), f"{folder}/{POSTINGS}")
        storage.replace_table(search.index_documents(stored), f"{folder}/{INDEX_DOCUMENTS}")
