"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before it has written and returns
those that go on, with the same columns, whatever these are called; the last returns the training
sequences: the token ids of every piece and where it lies. Intermediate tables lie in the cluster's
shared checkpoint folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import mixing, near_duplicates, packing, queries, secrets, toxicity
from rollcall.llm.tables import RunTables


INPUTS = ("doc_id", "text", "source")


def _plain(docs: DataFrame) -> DataFrame:
    """``docs`` with numbered names for the columns that no stage works on, so that none clashes with an operator's own."""
    return docs.toDF(*[c if c in INPUTS else f"column_{i}" for i, c in enumerate(docs.columns)])


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    plain = _plain(docs)
    scored = toxicity.toxicity_scores(plain, queries.toxicity_model(spark, docs, sf_dir))
    return scored.where("predicted = 0").select(plain.columns).toDF(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; equal rows count once.

    An id that stands on different texts doesn't say which of them is the copy, so all of these stay.
    """
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    content = F.xxhash64("text")
    unclear = docs.groupBy("doc_id").agg(F.min(content).alias("least"), F.max(content).alias("most")).where("least != most")
    gone = copies.join(unclear, "doc_id", "left_anti")
    return docs.join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a placeholder."""
    masked = secrets.mask_secrets(docs, secrets.learn_formats(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, one row for each time."""
    plain = _plain(docs)
    taken = mixing.mix_sources(plain).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(plain.columns).toDF(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences: every token piece of each document with its ids, sequence and offset."""
    return packing.packed_documents(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in sf_dir."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    tables = RunTables("pipeline")
    for name, stage in STAGES:
        before, docs = docs, tables.write(stage(spark, docs, sf_dir))
        tables.drop(before)
    return docs
