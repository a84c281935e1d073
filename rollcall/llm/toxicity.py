"""Toxicity scores from weak supervision.

Word and word-beginning patterns that labelled toxic texts use far more often
than clean ones are dealt into many small lexicons. Each lexicon is a voter: it
fires on a text that has one of its patterns. A generative label model learns,
from the votes alone, how often each voter fires on toxic and on clean texts
and how far voters repeat one another, and turns votes into a probability of
being toxic. A logistic regression on the patterns learns these probabilities
and scores every text.

Everything fitted on Spark's driver is bounded: ``max_labelled`` rows with
their pattern hits, ``max_patterns`` patterns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.tables import bounded_sample, slices, utf8

MAX_LABELLED = 20_000
MAX_PATTERNS = 5_000
MIN_TEXTS = 3  # labelled toxic texts that a pattern must occur in
MIN_RATIO = 50.0  # times as frequent in toxic texts as in clean ones
VOTERS = 24
THRESHOLD = 0.3
_PUNCTUATION = b".,;:!?\"'()[]{}<>*#$%&|-_"


def patterns_of(text: bytes | None) -> set[bytes]:
    """The text's distinct words, and their beginnings of 4, 5 and 7 bytes marked with a star."""
    words = {w.strip(_PUNCTUATION) for w in set((text or b"").lower().split())}
    return words | {w[:n] + b"*" for w in words for n in (4, 5, 7) if len(w) > n}


@dataclass
class Model:
    weights: dict[bytes, float]
    bias: float

    def score(self, text: bytes | None) -> float:
        get, words = self.weights.get, set((text or b"").lower().split())
        found = set()
        for word in words:
            word = word.strip(_PUNCTUATION)
            for pattern in (word, word[:4] + b"*", word[:5] + b"*", word[:7] + b"*"):
                if get(pattern) is not None and (pattern[-1:] != b"*" or len(word) >= len(pattern)):
                    found.add(pattern)
        return float(1 / (1 + np.exp(-(self.bias + sum(self.weights[p] for p in found)))))


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability of being toxic for each row, from 0/1 lexicon votes (rows by voters) and 0/1 human labels.

    Expectation maximisation estimates how often each voter fires on either
    class. The label is a voter like the others, whose errors are estimated
    too. A lexicon that does not fire abstains; a further voter fires when
    all lexicons abstain. Voters that agree beyond what the class explains
    share their weight, so several copies of one opinion count about once.
    """
    votes = votes[:, votes.any(axis=0)]  # voters without a pattern say nothing
    votes = np.column_stack([votes, ~votes.any(axis=1), labels > 0, labels <= 0]).astype(float)
    posterior = np.where(labels > 0, 0.95, 0.02)
    prior = np.clip((labels > 0).mean(), 1e-4, 1 - 1e-4)
    for _ in range(rounds):
        toxic = (posterior @ votes + 0.5) / (posterior.sum() + 1)
        clean = ((1 - posterior) @ votes + 0.05) / ((1 - posterior).sum() + 1)
        residual = votes - np.outer(posterior, toxic) - np.outer(1 - posterior, clean)
        spread = np.sqrt((residual**2).sum(axis=0)) + 1e-9
        correlation = (residual.T @ residual) / np.outer(spread, spread)
        np.fill_diagonal(correlation, 1)
        share = 1 / np.clip(correlation, 0, 1).sum(axis=1)
        logit = np.log(prior / (1 - prior)) + votes @ (np.log(toxic / clean) * share)
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


def _widest(patterns: set[bytes]) -> list[bytes]:
    """The patterns that no other one covers: a word's beginning stands for all words that start so."""
    return sorted(p for p in patterns if not any(p[:n] + b"*" in patterns for n in range(1, len(p.rstrip(b"*")))))


def _regression(rows: np.ndarray, columns: np.ndarray, targets: np.ndarray, width: int) -> tuple[np.ndarray, float]:
    """Logistic regression on 0/1 features given as (row, column) pairs."""
    weights, bias = np.zeros(width), -1.0
    square, square_bias = np.full(width, 1e-8), 1e-8
    for _ in range(400):
        logit = bias + np.bincount(rows, weights[columns], len(targets))
        error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - targets
        gradient = np.bincount(columns, error[rows], width) + 0.05 * weights
        square += gradient**2
        square_bias += error.sum() ** 2
        weights -= 0.5 * gradient / np.sqrt(square)
        bias -= 0.5 * error.sum() / np.sqrt(square_bias)
    return weights, float(bias)


def fit(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, max_patterns: int = MAX_PATTERNS) -> Model:
    """Learn from ``labels`` (doc_id, toxic) and the texts of ``documents`` (doc_id, text).

    Rows with a null id or label teach nothing. Without any toxic text, or
    any clean one, every text gets the same low score.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    sample = bounded_sample(known, max_labelled, "doc_id")
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts: dict[bytes, list[int]] = {}
            for toxic, text in zip(batch.column("toxic").to_pylist(), utf8(batch.column("text"))):
                for pattern in patterns_of(text):
                    counts.setdefault(pattern, [0, 0])[toxic > 0] += 1
            clean, bad = zip(*counts.values()) if counts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array(clean, pa.int64()), pa.array(bad, pa.int64())],
                ["pattern", "clean", "bad"],
            )

    sizes = {r["toxic"] > 0: r["n"] for r in texts.groupBy((F.col("toxic") > 0).cast("int").alias("toxic")).agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return Model({}, -3.0)
    ratio = (F.col("bad") / F.lit(sizes[True])) / ((F.col("clean") + 0.5) / F.lit(sizes[False]))
    chosen = (
        texts.mapInArrow(spread, "pattern binary, clean long, bad long")
        .groupBy("pattern")
        .agg(F.sum("clean").alias("clean"), F.sum("bad").alias("bad"))
        .where((F.col("bad") >= MIN_TEXTS) & (ratio >= MIN_RATIO) & (F.length("pattern") > 2))
        .orderBy(F.desc("bad"), "clean", "pattern")
        .limit(max_patterns)
        .collect()
    )
    patterns = _widest({bytes(r["pattern"]) for r in chosen})
    if not patterns:
        return Model({}, -3.0)
    place = {p: i for i, p in enumerate(patterns)}

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [sorted(place[p] for p in patterns_of(t) if p in place) for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))], ["toxic", "hits"])

    sampled = texts.mapInArrow(hits, "toxic int, hits array<int>").collect()
    found = [r["hits"] for r in sampled]
    rows = np.repeat(np.arange(len(found)), [len(h) for h in found])
    columns = np.fromiter((c for h in found for c in h), np.int64, len(rows))
    votes = np.zeros((len(found), VOTERS), bool)
    votes[rows, columns % VOTERS] = True
    weights, bias = _regression(rows, columns, label_model(votes, np.array([r["toxic"] for r in sampled])), len(place))
    return Model({p: float(weights[i]) for p, i in place.items()}, bias)


def toxicity_scores(documents: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from the threshold on); columns of these names are replaced.

    Each row is scored on its text alone; a null text counts as empty.
    """
    from pyspark.sql import types as T

    kept = documents.drop("score", "predicted")
    schema = T.StructType(kept.schema.fields + [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = np.array([model.score(t) for t in utf8(batch.column("text"))], float)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                [*batch.schema.names, "score", "predicted"],
            )

    return kept.mapInArrow(run, schema)
