"""Scoring texts with word statistics of the corpus.

The base score counts every word exactly. ``NgramFilter`` is a log-frequency
Bloom filter: a run of one or two words that occurs c times is stored once for
each level up to log(c). Asking for level 1, 2, ... until one is missing gives
its count back within a few percent. The filter is as large as its runs need.

Word counts and filter segments live on the task that owns a range of hashes.
Groups of documents send each of their words and runs there once and get the
counts back, so no task ever holds the statistics of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.tables import RunTables, slices, utf8
from rollcall.llm.words import mixed, word_hashes

LEVEL_BASE = 1.3
PROBES = 3  # bits per stored level
GROUP_TOKENS = 2_000_000
SEGMENT_TEXT = 8 << 20  # bytes of text for each segment, so that a segment's size does not follow the corpus
PLACED_KEYS = 1 << 18  # keys whose bits a task works out at once: each takes many times its own size
SHARES = np.array([0, 0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9])  # of the two-word estimate
END = np.uint64(xxhash.xxh3_64_intdigest(b""))  # no word is empty


def tokens(text: bytes | None) -> np.ndarray:
    """Hashes of a text's words, A to Z lower-cased, and of its end."""
    return np.append(word_hashes((text or b"").lower().split()), END)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Documents that a task handles together, the tokens of all of them in a row, and how many each has."""
    for batch in slices(batches, "text", GROUP_TOKENS * 6):
        rows = [tokens(t) for t in utf8(batch.column("text"))]
        if rows:
            yield batch, np.concatenate(rows), np.array([len(r) for r in rows])


def _segments(texts: DataFrame) -> int:
    """A power of two of segments: several for each shuffle partition, and more for more text."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return 1 << max(6, (max(4 * partitions, size // SEGMENT_TEXT) - 1).bit_length())


def _cuts(sorted_hashes: np.ndarray, segments: int) -> np.ndarray:
    """Where each segment (equal ranges of hashes) starts and ends."""
    starts = np.arange(segments, dtype=np.uint64) << np.uint64(64 - segments.bit_length() + 1)
    return np.append(np.searchsorted(sorted_hashes, starts), len(sorted_hashes))


@dataclass
class NgramFilter:
    """Counts of all one- and two-word runs: a table of (segment, bits), one row for each range of runs."""

    segments: int
    bits: DataFrame


def level_of(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def count_of(levels: np.ndarray) -> np.ndarray:
    """Middle of the counts that share a level; 0 for level 0."""
    return np.where(levels > 1, LEVEL_BASE ** (levels - 0.5), levels)


def _runs(hashes: np.ndarray) -> np.ndarray:
    """Keys of each token alone, then of each token with the one before it; an end, the last token, precedes the first."""
    return np.append(mixed(hashes), mixed(np.roll(hashes, 1) * np.uint64(0x9E3779B97F4A7C15) + hashes))


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bits of a segment of ``size`` bits that stand for each key (its lower 32 bits) at a level."""
    seed = keys.astype(np.uint64) | (np.uint64(level) << np.uint64(32))
    steps = np.arange(1, PROBES + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed(seed[:, None] + steps) % np.uint64(size)).astype(np.int64)


def stored_bits(keys: np.ndarray, levels: np.ndarray, least_bytes: int = 0) -> np.ndarray:
    """A segment, at most half full, that holds every key at each level up to its own."""
    bits = np.zeros(8 * max(least_bytes, int(np.ceil(levels.sum() * PROBES / 0.69 / 8))), bool)
    for start in range(0, len(keys), PLACED_KEYS):
        some, up_to = keys[start : start + PLACED_KEYS], levels[start : start + PLACED_KEYS]
        for level in range(1, int(up_to.max()) + 1):
            bits[_places(some[up_to >= level], level, len(bits))] = True
    return np.packbits(bits, bitorder="little")


def stored_levels(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The highest level up to which every level of a key is stored, 0 for an unknown run."""
    found = np.zeros(len(keys), np.uint8)
    for start in range(0, len(keys) if len(bits) else 0, PLACED_KEYS):
        alive, level = np.arange(start, min(start + PLACED_KEYS, len(keys))), 1
        while len(alive):
            places = _places(keys[alive], level, 8 * len(bits))
            alive = alive[np.all(bits[places >> 3] >> (places & 7).astype(np.uint8) & 1, axis=1)]
            found[alive] = level
            level += 1
    return found


def fit(training: DataFrame, filter_bytes: int = 0) -> NgramFilter:
    """Count all one- and two-word runs of ``training`` (text) and store every one of them.

    The filter is as large as that takes, and no smaller than ``filter_bytes``.
    """
    segments = _segments(training)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, _ in _groups(batches):
            keys, counts = np.unique(_runs(hashes), return_counts=True)
            cuts = _cuts(keys, segments)
            rows = [(s, keys[a:b].astype("u4").tobytes(), counts[a:b].astype("u4").tobytes()) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            kinds = (pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["segment", "keys", "counts"])

    def filled(table: pa.Table) -> pa.Table:
        keys, which = np.unique(_joined(table, "keys", "u4"), return_inverse=True)
        levels = level_of(np.bincount(which, _joined(table, "counts", "u4")))
        bits = stored_bits(keys, levels, filter_bytes // segments).tobytes()
        return pa.table({"segment": table.column("segment")[:1], "bits": pa.array([bits], pa.binary())})

    counted = training.select("text").mapInArrow(runs, "segment int, keys binary, counts binary")
    return NgramFilter(segments, RunTables("language_model").write(counted.groupBy("segment").applyInArrow(filled, "segment int, bits binary"), large_rows=True))


def _joined(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _hashes(group: dict) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of a group in order, and which of them each token is."""
    words = np.frombuffer(group["words"], "u8")
    return words, np.frombuffer(group["tokens"], np.min_scalar_type(len(words)))


def _estimates(group: dict, less: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token of a group, the level of the word before it and its two-word and one-word estimates.

    ``less`` is taken off the counts of pairs and of the words before them; ``size`` is the total of the counts.
    """
    alone, pairs = (np.frombuffer(group[c], "u1").astype(np.int64) for c in ("word_levels", "pair_levels"))
    before = np.roll(alone, 1)
    together = np.minimum(np.maximum(count_of(pairs) - less, 0) / np.maximum(count_of(before) - less, 1), 1)
    return before, together, (count_of(alone) + 1 - less) / size


def _weights(groups: DataFrame, size: int) -> np.ndarray:
    """For each level of the first word, the share of the two-word estimate that suits texts left out of the counts.

    Every training text counts; only sums per level and share are gathered.
    """

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((256, len(SHARES)))
        for group in _rows(batches):
            chosen = np.repeat(np.frombuffer(group["training"], "?"), np.frombuffer(group["lengths"], "i8"))
            before, together, alone = (x[chosen] for x in _estimates(group, 1, size))
            for i, share in enumerate(SHARES):
                total[:, i] += np.bincount(before, np.log(share * together + (1 - share) * np.maximum(alone, 1 / size)), 256)
        level, share = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(level), pa.array(share), pa.array(total[level, share])], ["level", "share", "gain"])

    total = np.zeros((256, len(SHARES)))
    for row in groups.mapInArrow(gains, "level long, share long, gain double").groupBy("level", "share").agg(F.sum("gain").alias("gain")).collect():
        total[row["level"], row["share"]] = row["gain"]
    return SHARES[np.argmax(total, axis=1)]


def score_texts(documents: DataFrame, model: NgramFilter) -> DataFrame:
    """doc_id, training, n_tokens, n_known, train_tokens, base_score and score of every row.

    ``documents`` has doc_id (long), text and training (boolean). base_score
    adds log10((c + 1) / (N + V + 1)) over tokens: c counts the token in
    training texts, N all tokens there and V the distinct ones, all exact.
    score is the log10 probability by the model's counts, where all training
    texts decide how much the word before a token matters. A null text is one
    end token; rows with equal ids each get their own result.
    """
    segments, tables = model.segments, RunTables("language_model")
    unknown = -(1 << 63)  # stands for a null id

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (batch, hashes, lengths) in enumerate(_groups(batches)):
            words, which = np.unique(hashes, return_inverse=True)
            facts = (
                batch.column("doc_id").fill_null(unknown).to_numpy().astype("i8"), batch.column("training").to_numpy(False).astype(bool),
                lengths.astype("i8"), words, which.astype(np.min_scalar_type(len(words))),
            )
            part = (TaskContext.get().partitionId() << 32) + number
            yield pa.RecordBatch.from_arrays([pa.array([part]), *[pa.array([x.tobytes()], pa.binary()) for x in facts]], ["part", "ids", "training", "lengths", "words", "tokens"])

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _rows(batches):
            words, which = _hashes(group)
            training = np.repeat(np.frombuffer(group["training"], "?"), np.frombuffer(group["lengths"], "i8"))
            times, runs = np.bincount(which[training], minlength=len(words)), np.unique(_runs(words[which]))
            ends = [zip(c, c[1:]) for c in (_cuts(words, segments), _cuts(runs, segments))]
            rows = [
                (s, group["part"], words[a:b].tobytes(), times[a:b].astype("u4").tobytes(), runs[c:d].astype("u4").tobytes())
                for s, ((a, b), (c, d)) in enumerate(zip(*ends)) if a < b or c < d
            ]
            kinds = (pa.int32(), pa.int64(), *[pa.binary()] * 3)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["segment", "part", "words", "times", "runs"])

    def answered(asked: pa.Table, stored: pa.Table) -> pa.Table:
        names, which = np.unique(_joined(asked, "words", "u8"), return_inverse=True)
        total = np.bincount(which, _joined(asked, "times", "u4"), len(names)).astype("i8")
        keys, place = np.unique(_joined(asked, "runs", "u4"), return_inverse=True)
        counts, levels = total[which], stored_levels(_joined(stored, "bits", "u1"), keys)[place]
        cut = lambda values, column, width: [x.tobytes() for x in np.split(values, np.cumsum([len(b) // width for b in asked.column(column).to_pylist()])[:-1])] if len(asked) else []
        once = lambda value: pa.array([int(value), *[0] * (len(asked) - 1)][: len(asked)], pa.int64())
        return pa.table({
            "part": asked.column("part"), "segment": asked.column("segment"), "counts": pa.array(cut(counts, "words", 8), pa.binary()),
            "levels": pa.array(cut(levels, "runs", 4), pa.binary()), "all_tokens": once(total.sum()), "all_words": once((total > 0).sum()),
        })

    groups = tables.write(documents.select("doc_id", "text", "training").mapInArrow(grouped, "part long, ids binary, training binary, lengths binary, words binary, tokens binary"), large_rows=True)
    questions = groups.mapInArrow(asked, "segment int, part long, words binary, times binary, runs binary")
    answers = tables.write(questions.groupBy("segment").cogroup(model.bits.groupBy("segment")).applyInArrow(
        answered, "part long, segment int, counts binary, levels binary, all_tokens long, all_words long"
    ))
    known = answers.agg(F.sum("all_tokens"), F.sum("all_words")).first()
    all_tokens, size = known[0] or 0, (known[0] or 0) + (known[1] or 0) + 1

    def counted(group: pa.Table, answers: pa.Table) -> pa.Table:
        own, answers = group.to_pylist()[0], answers.sort_by("segment")
        words, which = _hashes(own)
        lengths = np.frombuffer(own["lengths"], "i8")
        owner, counts = np.repeat(np.arange(len(lengths)), lengths), _joined(answers, "counts", "i8")[which]
        levels = _joined(answers, "levels", "u1")[np.unique(_runs(words[which]), return_inverse=True)[1]]
        base = np.bincount(owner, np.log10(counts + 1)) - lengths * np.log10(size)
        facts = {"known": np.bincount(owner, counts > 0).astype("i8"), "base": base, "word_levels": levels[: len(which)], "pair_levels": levels[len(which) :]}
        return pa.table({c: pa.array([v], pa.binary()) for c, v in ({c: own[c] for c in ("ids", "training", "lengths")} | {c: v.tobytes() for c, v in facts.items()}).items()})

    levelled = tables.write(groups.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        counted, "ids binary, training binary, lengths binary, known binary, base binary, word_levels binary, pair_levels binary"
    ), large_rows=True)
    tables.drop(groups)
    tables.drop(answers)
    weights = _weights(levelled, size)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _rows(batches):
            ids, training, lengths, seen, base = (np.frombuffer(group[c], t) for c, t in zip(("ids", "training", "lengths", "known", "base"), ("i8", "?", "i8", "i8", "f8")))
            before, together, alone = _estimates(group, 0, size)
            chances = np.log10(weights[before] * together + (1 - weights[before]) * alone)
            columns = {
                "doc_id": pa.array(ids, pa.int64(), mask=ids == unknown), "training": training, "n_tokens": lengths, "n_known": seen,
                "train_tokens": np.full(len(ids), all_tokens), "base_score": base, "score": np.bincount(np.repeat(np.arange(len(ids)), lengths), chances),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return levelled.mapInArrow(scored, "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
