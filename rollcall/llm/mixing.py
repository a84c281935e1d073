"""Mixing sources to target weights by whole documents.

Each source gets a target number of words. Every document of a source is taken
as often as the target holds the whole source; what is left of the target is
filled by one further copy of some documents, drawn by Pareto order sampling:
documents rank by random odds divided by inclusion odds, and the first ones
are taken until their words reach the rest of the target. Random numbers come
from hashes of the document id, so a rerun takes the same documents.

The cut-off rank of a source is found from counts per rank bucket, then inside
the one bucket that it falls into, so no source is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.tables import RunTables

MOST_COPIES = 3
BUCKETS = 1 << 14
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, total: float | None = None, most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to rows of (source, source_size), one row per source.

    Sources in order of their names, null last, weigh 1, 2, 3, 1, 2, 3 and so
    on. They share ``total`` (by default all words there are) by weight; no
    target exceeds ``most`` times its source, and what that leaves over is
    shared again among the others. Sorted by the share at which they reach
    their limit, the sources at their limit come first, so running sums give
    the final share of a unit of weight.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    weighed = sizes.withColumn(
        "weight", (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3 + 1
    ).withColumn("limit", F.col("source_size") * float(most))
    wanted = F.sum("source_size").over(everything).cast("double") if total is None else F.lit(float(total))
    share = (wanted - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    return (
        weighed.withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("share", share)
        .withColumn("share", F.max(F.when(F.col("share") <= F.col("full_at"), F.col("share"))).over(everything))
        .select(
            "source",
            "source_size",
            F.least("limit", F.coalesce(F.col("share") * F.col("weight"), F.col("limit"))).alias("target"),
        )
    )


def _rank(document_id: Column, size: Column, share: Column, mean: Column, seed: int) -> Column:
    """Random odds divided by inclusion odds, brought to 0..1.

    Short documents have higher inclusion odds: they fill a target more exactly.
    """
    draw = (F.pmod(F.xxhash64(document_id, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    inclusion = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), share * F.greatest(F.lit(0.5), F.least(F.lit(2.0), mean / F.greatest(size, F.lit(1))))))
    ratio = (draw / (1 - draw)) / (inclusion / (1 - inclusion))
    return ratio / (1 + ratio)


def mix_sources(documents: DataFrame, seed: int = 0) -> DataFrame:
    """``documents`` (doc_id, text, source, ...) with size, source_size, target and copies.

    ``copies`` says how often the mix takes the document, 0 to MOST_COPIES.
    Rows with the same id are drawn together; a null source is a source of
    its own; columns of the added names are replaced, all others may have any
    name. An empty table stays empty.
    """
    added = ("size", "source_size", "target", "copies")
    tables = RunTables("mixing")
    sized = tables.write(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sources = tables.write(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).select("source", "source_size"))
        .join(sized.groupBy(F.col("source").alias("s")).agg(F.greatest(F.lit(1.0), F.avg("size")).alias("mean")), F.col("source").eqNullSafe(F.col("s")))
        .drop("s")
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.try_divide("target", "source_size"))).otherwise(0).cast("int"))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    facts = sources.withColumnRenamed("source", "s")
    ranked = (
        sized.join(facts, F.col("source").eqNullSafe(F.col("s")))
        .where("rest > 0 and size > 0")
        .select("source", "size", "rest", _rank(F.col("doc_id"), F.col("size"), F.col("rest") / F.greatest("source_size", F.lit(1)), F.col("mean"), seed).alias("rank"))
        .withColumn("bucket", F.floor(F.col("rank") * BUCKETS))
    )
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    edges = (
        ranked.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
        .withColumn("upto", F.sum("words").over(running))
        .where("upto >= rest and upto - words < rest")
        .select(F.col("source").alias("s"), F.col("bucket").alias("b"), (F.col("upto") - F.col("words")).alias("before"))
    )
    inside = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    cuts = (
        ranked.join(edges, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .withColumn("upto", F.col("before") + F.sum("size").over(inside))
        .groupBy("source")
        .agg(F.coalesce(F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("rest"), F.col("rank"))), F.min("bucket") / BUCKETS).alias("cut"))
    )
    plan = tables.write(
        facts.join(cuts, F.col("s").eqNullSafe(F.col("source")), "left").drop("source").withColumn("cut", F.coalesce("cut", F.lit(-1.0)))
    )
    whole = documents.drop(*added).select(F.struct("*").alias("document"))
    marked = whole.withColumn("size", word_count(F.col("document.text"))).join(plan, F.col("document.source").eqNullSafe(F.col("s")))
    extra = _rank(F.col("document.doc_id"), F.col("size"), F.col("rest") / F.greatest("source_size", F.lit(1)), F.col("mean"), seed) <= F.col("cut")
    return marked.select(
        "document.*",
        "size",
        "source_size",
        "target",
        (F.col("whole") + F.when((F.col("rest") > 0) & (F.col("size") > 0) & extra, 1).otherwise(0)).alias("copies"),
    )
