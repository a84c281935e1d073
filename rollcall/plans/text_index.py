"""A stored full-text index of the materials that follows new, rewritten and removed texts.

Under one folder lie the postings (token, material_id, class_id, tf, doc_len),
one row per material with a text (material_id, class_id, doc_len, text_hash),
and the number of these materials with their mean length. Postings are stored
by ranges of materials and sorted by token inside each file: a search skips all
row groups without its tokens, and an update writes only the files anew that
hold a material of the batch.

An update compares the batch with the stored hashes first, so materials that
the index already has as they are cost nothing, and applying a batch again
changes nothing. Postings are committed before the materials' rows; an update
that stops in between is finished by the next one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import search
from rollcall.operators.sizing import checkpointed
from rollcall.session import checkpoint_dir
from rollcall.sources import storage
from rollcall.sources.tables import read_table, table_path

POSTINGS, DOCUMENTS, STATISTICS, SOURCE = "postings", "documents", "statistics", "source"
TASK_CHARACTERS = 1 << 20  # of text for each task that makes postings: they take over 50 bytes of its memory for each character
PAGES = {"parquet.page.row.count.limit": 5000}  # a search reads whole pages, at least one of each file with its token


def _documents(materials: DataFrame) -> DataFrame:
    hashed = materials.select("material_id", F.sha2("content", 256).alias("text_hash"))
    return search.index_documents(materials).join(hashed, "material_id")


def _postings(materials: DataFrame) -> DataFrame:
    """The sorted postings, in ranges of materials with about ``TASK_CHARACTERS`` of text each.

    The texts are dealt out, not their postings, which take several times as many bytes.
    """
    texts = materials.select("material_id", "class_id", "content")
    length = texts.agg(F.sum(F.length("content"))).first()[0] or 0
    return search.text_index(texts.repartitionByRange(1 + length // TASK_CHARACTERS, "material_id")).sortWithinPartitions("token", "material_id")


def _store_statistics(spark: SparkSession, folder: str) -> None:
    documents = storage.read_current(spark, f"{folder}/{DOCUMENTS}")
    storage.replace_if_changed(documents.agg(F.count("*").alias("materials"), F.avg("doc_len").alias("mean_length")), f"{folder}/{STATISTICS}")


def build_index(materials: DataFrame, folder: str) -> None:
    """Store the index of ``materials`` (material_id unique, class_id, content) under ``folder``, in place of any earlier one."""
    storage.replace_table(_postings(materials), f"{folder}/{POSTINGS}", **PAGES)
    storage.replace_table(_documents(materials), f"{folder}/{DOCUMENTS}")
    _store_statistics(materials.sparkSession, folder)


def update_index(batch: DataFrame, folder: str, removed: DataFrame | None = None) -> None:
    """Bring the index under ``folder`` up to date with a batch of materials as they are now.

    Materials of the batch are added, or take the place of their earlier text;
    a text that is now null leaves nothing behind. ``removed`` (material_id)
    names materials that no longer exist. All others stay as they are.
    """
    spark = batch.sparkSession
    stored = storage.read_current(spark, f"{folder}/{DOCUMENTS}").select("material_id", F.col("class_id").alias("_class"), F.col("text_hash").alias("_hash"))
    now = batch.select("material_id", "class_id", F.sha2("content", 256).alias("text_hash")).join(stored, "material_id", "left")
    same = F.col("text_hash").eqNullSafe(F.col("_hash")) & (F.col("_hash").isNull() | F.col("class_id").eqNullSafe(F.col("_class")))
    changed = now.where(~same).select("material_id")
    if removed is not None:
        changed = changed.union(removed.select("material_id").join(stored, "material_id", "left_semi")).distinct()
    changed = checkpointed(changed)
    if not changed.isEmpty():
        fresh = batch.join(changed, "material_id", "left_semi")
        fresh = fresh if removed is None else fresh.join(removed.select("material_id"), "material_id", "left_anti")
        storage.replace_keys(f"{folder}/{POSTINGS}", changed, _postings(fresh), **PAGES)
        storage.replace_keys(f"{folder}/{DOCUMENTS}", changed, _documents(fresh))
    _store_statistics(spark, folder)


def current_index(spark: SparkSession, root: str) -> str:
    """The folder of an up-to-date index of the materials under ``root``.

    The index is built at the first call. It stays in the shared checkpoint
    folder, and is brought up to date when the table's files have changed since.
    """
    path = table_path(root, "materials")
    files = hashlib.sha256(repr(sorted(storage.list_files(spark, path))).encode()).hexdigest()
    folder = f"{checkpoint_dir(spark)}/rollcall/text-index/{hashlib.sha256(path.encode()).hexdigest()}"
    seen = lambda: f"{folder}/{SOURCE}/{storage.current_version(spark, f'{folder}/{DOCUMENTS}')}-{files}"
    if not storage.exists(spark, seen()):
        materials = read_table(spark, root, "materials")
        if storage.current_version(spark, f"{folder}/{DOCUMENTS}"):
            stored = storage.read_current(spark, f"{folder}/{DOCUMENTS}").select("material_id")
            update_index(materials, folder, removed=stored.join(materials, "material_id", "left_anti"))
        else:
            build_index(materials, folder)
        if not storage.exists(spark, seen()):
            storage.write_small_file(spark, seen(), "")
    return folder


def read_index(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(postings, documents) as term searches take them."""
    return storage.read_current(spark, f"{folder}/{POSTINGS}"), storage.read_current(spark, f"{folder}/{DOCUMENTS}")


def token_counts(postings: DataFrame, name: str) -> DataFrame:
    """token and ``name``, the number of materials that hold it."""
    return postings.groupBy("token").agg(F.count("*").alias(name))


def token_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """token, materials_before, materials_after for every token of either of two states of the postings."""
    both = token_counts(before, "materials_before").join(token_counts(after, "materials_after"), "token", "full")
    return both.na.fill(0, ["materials_before", "materials_after"])
