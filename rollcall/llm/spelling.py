"""Groups of spelling variants: rare words that are one edit away from a much more frequent one.

Words are near if one inserted, deleted or replaced character turns one into
the other. Such pairs are found through pieces that the edit leaves alone. The
shorter word of a pair is cut into two chunks that do not overlap, and one of
them survives; the longer word contributes its positional grams of the chunks'
lengths, where a chunk can lie after one edit: at its own place or one further.
A join of chunks with grams gives candidates, and each is verified.

Many words can share a chunk. Where they do, the part of the words outside the
chunk holds the edit, and is cut in two again, as often as needed: in the end
words meet that differ in nothing else.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.tables import RunTables, slices, utf8

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
LEAST_LENGTH = 6
LEAST_COUNT = 5
RATIO = 5  # how many times as frequent the usual form is at least
PAIRS = 20_000  # most candidates that one chunk may give


def word_counts(documents: DataFrame, pattern: str = LETTERS) -> DataFrame:
    """word and n, how often it occurs in ``documents`` (text, ...); A to Z lower-cased, null texts without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = re.compile(pattern).findall
        for batch in slices(batches, "text"):
            counts: Counter[str] = Counter()
            for text in utf8(batch.column("text")):
                counts.update(words((text or b"").lower().decode("utf-8", "replace")))
            yield pa.RecordBatch.from_arrays([pa.array([*counts], pa.string()), pa.array([*counts.values()], pa.int64())], ["word", "n"])

    texts = documents.select(F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _cut(parts: DataFrame) -> DataFrame:
    """Each word twice: with the left or the right half of its open part as the chunk or gram that must match.

    The open part starts at ``start`` and has ``open`` characters in the shorter
    word, and ``more`` further ones in the longer. The other half stays open.
    """
    half = F.floor(F.col("open") / 2).cast("int")
    piece = lambda start, length: F.substring(F.col("word"), start + 1, length)
    left = F.struct((F.col("start") + half).alias("start"), (F.col("open") - half).alias("open"), piece(F.col("start"), half).alias("piece"))
    right = F.struct("start", half.alias("open"), piece(F.col("start") + half + F.col("more"), F.col("open") - half).alias("piece"))
    cut = parts.withColumn("_half", F.explode(F.array(left, right)))
    key = F.xxhash64("key", "_half.start", "_half.open", "_half.piece")
    return cut.select("word", "longer", "more", F.col("_half.start"), F.col("_half.open"), key.alias("key"))


def near_words(words: DataFrame, pairs: int = PAIRS) -> DataFrame:
    """All pairs (a, b) of ``words`` (word) that exactly one edit of one character separates, each in both orders."""
    tables = RunTables("near_words")
    length = F.char_length("word")
    role = lambda longer, more: F.struct(F.lit(longer).alias("longer"), F.lit(more).alias("more"))
    roles = words.select("word", F.explode(F.array(role(False, 0), role(True, 0), role(True, 1))).alias("r"))
    open_length = length - F.col("r.more")  # of the shorter word of a pair
    parts = roles.select("word", "r.*", F.lit(0).alias("start"), open_length.alias("open"), F.xxhash64(open_length).alias("key")).where("open > 0")
    found = words.select(F.col("word").alias("a"), F.col("word").alias("b")).limit(0)
    while True:
        parts = tables.write(_cut(parts))
        met = parts.groupBy("key").agg(F.count_if("longer").alias("grams"), F.count_if(~F.col("longer")).alias("chunks"), F.max("open").alias("open"))
        met = met.where("grams > 0 AND chunks > 0").withColumn("crowded", (F.col("grams") * F.col("chunks") > pairs) & (F.col("open") > 1))
        met = tables.write(met.select("key", "crowded"))
        few = parts.join(met.where("not crowded"), "key")
        chunks = few.where("not longer").select("key", F.col("word").alias("a"))
        grams = few.where("longer").select("key", F.col("word").alias("b"), "more")
        candidates = chunks.join(grams, "key").where((F.col("more") == 1) | (F.col("a") < F.col("b")))
        near = candidates.where(F.levenshtein("a", "b", 1) == 1).select("a", "b")
        found = found.union(tables.write(near))
        crowded = met.where("crowded")
        if crowded.isEmpty():
            found = found.distinct()
            return found.union(found.select("b", "a"))
        parts = parts.join(crowded.select("key"), "key")


def _roots(forms: DataFrame) -> DataFrame:
    """word and root for every row of ``forms`` (word, form): the end of the chain of forms that starts at the word.

    Forms are more frequent from step to step, so chains end; each pass halves their length.
    """
    tables = RunTables("roots")
    now = tables.write(forms.select("word", F.col("form").alias("root")))
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        new = tables.write(now.select("word", "root").join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        tables.drop(now)
        now = new
        if now.where("moved").isEmpty():
            return now.select("word", "root")


def spelling_variants(documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: float = RATIO) -> DataFrame:
    """word, n, n_near, form, form_n and root for every frequent enough word of ``documents`` (text, ...).

    Words have at least ``least_length`` characters and ``least_count``
    occurrences. A word's form is the most frequent of its near words (the
    first in code-point order among equals), if that occurs at least ``ratio``
    times as often, otherwise null. Its root is where following forms ends:
    all words with one root are variants of it, and a word without a form is its own root.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    tables = RunTables("spelling")
    words = tables.write(word_counts(documents).where((F.col("n") >= least_count) & (F.char_length("word") >= least_length)))
    near = near_words(words.select("word")).toDF("word", "other").join(words.toDF("other", "other_n"), "other")
    best = F.max_by(F.struct("other", "other_n"), F.struct("other_n", "rank"))
    ranked = near.withColumn("rank", -F.row_number().over(Window.partitionBy("word").orderBy("other")))
    nearest = ranked.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = F.col("best.other_n") >= ratio * F.col("n")
    formed = tables.write(
        words.join(nearest, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.other")).alias("form"), F.when(usual, F.col("best.other_n")).alias("form_n")
        )
    )
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
