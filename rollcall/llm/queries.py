"""Jobs over the corpus tables: each applies one operator of this package to its whole table.

Each is a function of the session and the folder that holds the tables as
``<name>.parquet``. They return compact digests of the operators' results:
counts, checksums and places instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import byte_pairs, language_model, mixing, near_duplicates, neighbours, packing, repeats, repetition, secrets, toxicity, warc, whitening


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _in_fold(folds: int, fold: int):
    """Whether a document belongs to one of several folds, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def tokenizer_file() -> str:
    """The vocabulary that documents are packed with, from the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the repetition rules keep, with the counts behind it."""
    return repetition.repetition_rules(_table(spark, folder, "documents"))


def toxicity_model(spark: SparkSession, documents: DataFrame, folder: str) -> toxicity.Model:
    """The model learned from ``documents`` and the labels outside the held-out fold."""
    return toxicity.fit(documents, _table(spark, folder, "labels").where(~_in_fold(4, 2)))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.toxicity_scores(documents, toxicity_model(spark, documents, folder))
    return scored.select("doc_id", _in_fold(4, 2).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document has secrets: counts and a checksum for the fixed patterns, and all spans as text."""
    documents = _table(spark, folder, "documents")
    found = secrets.find_secrets(documents, secrets.learn_formats(documents))
    fixed = F.filter("secrets", lambda s: s["kind"] != secrets.FORMAT)
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k[0]) for k in secrets.KINDS], F.sha2(written(fixed), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans")
    )


def archive_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and read every record back through the index."""
    index = warc.write_archives(_table(spark, folder, "pages"))
    return warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token piece of every document lies in the packed training sequences."""
    return packing.packed_documents(_table(spark, folder, "documents"), tokenizer_file()).drop("ids")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which document of it is kept."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under word statistics of the documents outside the held-out fold."""
    held_out = _in_fold(7, 2)
    documents = _table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("training"))
    scored = language_model.score_texts(documents, language_model.fit(documents.where("training")))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding, searched among all."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats text found elsewhere, and a checksum of what is left."""
    cleaned = repeats.remove_repeats(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's token ids and of the bytes they decode to."""
    encoded = byte_pairs.encode_texts(_table(spark, folder, "documents"), tokenizer_file())
    written = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return byte_pairs.decode_ids(encoded, tokenizer_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four strongest uncorrelated components of all embeddings."""
    embeddings = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(embeddings.select("embedding"), 4)
    n, error = (model.n, model.identity_error) if model else (0, 0.0)
    return whitening.whiten(embeddings, model).withColumns({"n": F.lit(n).cast("long"), "identity_error": F.lit(error)}).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    )
