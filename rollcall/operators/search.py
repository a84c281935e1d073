"""Full-text search over material contents: postings, whole-token match, BM25 top-n.

Only ``content`` is searched, never the title. Tokens are whole lower-cased
word tokens (see ``rollcall.functions.text``); several term words are ORed.
Scoring is Okapi BM25 with idf = ln(1 + (N - n + 0.5) / (n + 0.5)), where N is
the number of materials with content and avgdl their mean token count.

Every material's whole text is tokenised once per query in a narrow stage;
only (material, matching token) rows are shuffled, so the shuffle is sized by
the hits, not the corpus. Corpus statistics are one-row scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.text import TOKEN_PATTERN, term_tokens, tokens

K1 = 1.2
B = 0.75


def documents(materials: DataFrame) -> DataFrame:
    """material_id, class_id, toks for materials with non-null content."""
    return materials.filter(F.col("content").isNotNull()).select(
        "material_id", "class_id", tokens("content").alias("toks")
    )


def text_index(materials: DataFrame) -> DataFrame:
    """Postings: token, material_id, class_id, tf (occurrences), doc_len (tokens in the text).

    Before a plain ``explode``, Spark filters out empty arrays, and works out each
    text's tokens twice more for that. The outer one leaves a null token to drop.
    """
    docs = documents(materials).select(
        "material_id", "class_id", F.size("toks").alias("doc_len"), F.explode_outer("toks").alias("token")
    ).filter(F.col("token").isNotNull())
    return docs.groupBy("token", "material_id", "class_id", "doc_len").agg(
        F.count("*").alias("tf")
    ).select("token", "material_id", "class_id", "tf", F.col("doc_len").cast("bigint"))


def text_match(materials: DataFrame, term: str) -> DataFrame:
    """Materials whose content shares at least one token with the term, unchanged."""
    return materials.filter(F.arrays_overlap(tokens("content"), term_tokens(term)))


def term_token_list(spark: SparkSession, term: str) -> list[str]:
    """The distinct tokens of a search term, in order, tokenised by Spark itself.

    The term is a parameter, not data: this evaluates one constant row.
    """
    row = spark.range(1).select(term_tokens(term).alias("t")).first()
    return list(row["t"] or [])


def _bm25_part(tf: Column, dl: Column, idf: Column, avgdl: Column, k1: float, b: float) -> Column:
    return idf * tf * F.lit(k1 + 1.0) / (tf + F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * dl / avgdl))


def _idf(n_docs: Column, n_t: Column) -> Column:
    return F.log(F.lit(1.0) + (n_docs - n_t + F.lit(0.5)) / (n_t + F.lit(0.5)))


def _equals(word: str):
    return lambda x: x == F.lit(word)


def term_frequencies(materials: DataFrame, words: list[str]) -> DataFrame:
    """material_id, class_id, dl, tf0..tfN for materials with content.

    dl counts tokens without building the token array. Only texts that contain
    one of the words as a substring are tokenised, since a text without the
    substring cannot hold the token.
    """
    low = F.lower(F.col("content"))
    cand = F.lit(False)
    for w in words:
        cand = cand | (F.instr(low, F.lit(w)) > 0)
    toks = F.when(cand, F.regexp_extract_all(low, F.lit(TOKEN_PATTERN), 0))
    docs = materials.filter(F.col("content").isNotNull()).select(
        "material_id",
        "class_id",
        F.regexp_count(low, F.lit(TOKEN_PATTERN)).alias("dl"),
        toks.alias("_toks"),
    )
    tfs = [
        F.coalesce(F.size(F.filter("_toks", _equals(w))), F.lit(0)).alias(f"tf{i}")
        for i, w in enumerate(words)
    ]
    return docs.select("material_id", "class_id", "dl", *tfs)


def bm25_scores(materials: DataFrame, term: str, k1: float = K1, b: float = B) -> DataFrame:
    """material_id, class_id, score for every material that matches the term.

    Each text becomes one row of counts. The corpus statistics (N, avgdl and
    each word's document frequency) are one scalar subquery over these rows,
    and the scoring computes them again. No shuffle.
    """
    words = term_token_list(materials.sparkSession, term)
    if not words:
        return materials.limit(0).select("material_id", "class_id", F.lit(0.0).alias("score"))
    # One row of counts per material, never the text.
    tf = term_frequencies(materials, words)
    # All statistics in one struct: one scalar subquery.
    stats = tf.agg(
        F.struct(
            F.count("*").alias("n"),
            F.avg("dl").alias("avgdl"),
            *[F.count_if(F.col(f"tf{i}") > 0).alias(f"df{i}") for i in range(len(words))],
        ).alias("s")
    ).scalar()
    n_docs = stats["n"]
    avgdl = stats["avgdl"]
    score = F.lit(0.0)
    hit = F.lit(False)
    for i in range(len(words)):
        tfc = F.col(f"tf{i}").cast("double")
        part = _bm25_part(tfc, F.col("dl").cast("double"), _idf(n_docs, stats[f"df{i}"]), avgdl, k1, b)
        score = score + F.when(F.col(f"tf{i}") > 0, part).otherwise(F.lit(0.0))
        hit = hit | (F.col(f"tf{i}") > 0)
    return tf.filter(hit).select("material_id", "class_id", score.alias("score"))


def search_index(
    postings: DataFrame, docs: DataFrame, term: str, k1: float = K1, b: float = B
) -> DataFrame:
    """BM25 scores from a stored index instead of the texts.

    ``postings`` (token, material_id, class_id, tf, doc_len) and ``docs``
    (material_id, class_id, doc_len, one row per material with content) are
    the tables ``text_index`` and ``index_documents`` produce. The filter on
    token reaches the Parquet scan, so only the term's postings are read.
    """
    words = term_token_list(postings.sparkSession, term)
    stats = docs.agg(F.struct(F.count("*").alias("n"), F.avg("doc_len").alias("avgdl")).alias("s")).scalar()
    hits = postings.filter(F.col("token").isin(words))
    df_t = hits.groupBy("token").agg(F.count("*").alias("n_t"))
    # df_t holds one row per distinct term word, so broadcasting it is bounded.
    parts = hits.join(F.broadcast(df_t), "token").select(
        "material_id",
        "class_id",
        _bm25_part(
            F.col("tf").cast("double"),
            F.col("doc_len").cast("double"),
            _idf(stats["n"], F.col("n_t")),
            stats["avgdl"],
            k1,
            b,
        ).alias("part"),
    )
    return parts.groupBy("material_id", "class_id").agg(F.sum("part").alias("score"))


def index_documents(materials: DataFrame) -> DataFrame:
    """material_id, class_id, doc_len of every material with content (the index's document table)."""
    return materials.filter(F.col("content").isNotNull()).select(
        "material_id", "class_id", F.regexp_count(F.lower("content"), F.lit(TOKEN_PATTERN)).cast("bigint").alias("doc_len")
    )


def top_n(scores: DataFrame, n: int | None) -> DataFrame:
    """The n best scores, ties by smaller material_id; all of them when n is None."""
    ordered = scores.orderBy(F.col("score").desc(), F.col("material_id").asc())
    return ordered if n is None else ordered.limit(int(n))


def scores(materials: DataFrame, term: str, index: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """material_id, class_id, score of the materials matching a term.

    With ``index`` = (postings, documents) as stored by the index build, only
    the postings of the term's tokens are read; without it the texts are
    tokenised. Both give the same scores.
    """
    if index is None:
        return bm25_scores(materials, term)
    postings, docs = index
    return search_index(postings, docs, term)


def text_search_top_n(
    materials: DataFrame, term: str, n: int | None = 1000, index: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """material_id, class_id, score of the n best-scoring materials for a term."""
    return top_n(scores(materials, term, index), n).select("material_id", "class_id", "score")


def matching_classes(
    materials: DataFrame, term: str, max_hits: int | None = 1000,
    index: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Distinct non-null class_id among the hits, under the hit cap (None lifts it).

    The cap applies before any later filter, so a capped-out hit is lost even
    when its class would pass that filter.
    """
    if max_hits is None:
        hits = scores(materials, term, index)
    else:
        hits = text_search_top_n(materials, term, max_hits, index)
    return hits.filter(F.col("class_id").isNotNull()).select("class_id").distinct()
