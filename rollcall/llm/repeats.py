"""Long byte strings that occur more than once in a corpus, in one document or across documents.

Every stretch of ``LENGTH`` bytes has an anchor: of the shorter strings inside
it, the leftmost with the smallest hash. Equal stretches have equal anchors at
the same place, so only documents' surroundings of equal anchors need to be
compared. Neighbouring stretches that share an anchor make one piece.

The surroundings of one anchor form a small enhanced suffix array: what follows
the anchor is sorted, and a scan with a stack over the common prefixes of
neighbours yields the tree of common-prefix intervals. In each interval, the
text before the anchor tells how far the repeats extend to the left before the
occurrences differ. Each occurrence thus meets all others, not just its
neighbours in the array.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.tables import RunTables, slices, utf8
from rollcall.llm.words import mixed

LENGTH = 200
BLOCK_BYTES = 4 << 20  # text in a block
GROUP_BYTES = 32 << 20  # text around anchors that one task compares at once
CROWDED = 50_000  # different surroundings, from which on an anchor is dealt to many tasks
_STEP = 0x9E3779B97F4A7C15


def _string_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """Hash of every string of ``size`` bytes."""
    def join(left: np.ndarray, right: np.ndarray, shift: int, width: int) -> np.ndarray:
        n = len(right) - shift
        return left[:n] * np.uint64(pow(_STEP, width, 1 << 64)) + right[shift:]

    runs, step = {1: mixed(text.astype(np.uint64) + np.uint64(1))}, 1
    while 2 * step <= size:
        runs[2 * step] = join(runs[step], runs[step], step, step)
        step *= 2
    done, at = runs[step], step
    while at < size:
        step = 1 << ((size - at).bit_length() - 1)
        done, at = join(done, runs[step], at, step), at + step
    return mixed(done)


def _leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the leftmost smallest value among the ``width`` values from each place on."""
    least, place, step = values, np.arange(len(values), dtype=np.int64), 1

    def join(shift: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(least) - shift
        right = least[shift:] < least[:n]
        return np.where(right, least[shift:], least[:n]), np.where(right, place[shift:], place[:n])

    while 2 * step <= width:
        least, place = join(step)
        step *= 2
    return join(width - step)[1] if width > step else place


def pieces(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and place of each anchor, and where its piece starts and ends."""
    if len(text) < length:
        return (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)
    size = length // 2
    hashes = _string_hashes(np.frombuffer(text, np.uint8), size)
    anchor = _leftmost_least(hashes, length - size + 1)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    last = np.append(first[1:], len(anchor)) - 1
    return mixed(hashes[anchor[first]]), anchor[first], first, last + length  # mixed anew: smallest hashes are all small


def _common(a: bytes, b: bytes) -> int:
    return len(os.path.commonprefix((a, b)))


def repeat_extents(before: list[bytes], after: list[bytes], length: int = LENGTH) -> list[tuple[int, int]]:
    """For different surroundings of one anchor: how far repeats of at least ``length`` bytes reach to its left and right.

    ``before`` is the text up to the anchor reversed, ``after`` the text from the anchor on. (0, 0) means no repeat.
    """
    order = sorted(range(len(after)), key=after.__getitem__)
    shared = [_common(after[a], after[b]) for a, b in zip(order, order[1:])] + [-1]
    left, right = [0] * len(after), [0] * len(after)

    def report(start: int, end: int, reach: int) -> None:
        """An interval of the tree: its members agree on ``reach`` bytes from the anchor on."""
        need = max(length - reach, 0)
        members = sorted(order[start:end], key=before.__getitem__)
        for a, b in zip(members, members[1:]):
            back = _common(before[a], before[b])  # beyond this, the two differ
            if back >= need:
                for m in (a, b):
                    left[m], right[m] = max(left[m], back), max(right[m], reach)

    stack = []  # open intervals: common prefix, first member
    for i, reach in enumerate(shared):
        start = i
        while stack and stack[-1][0] > reach:
            deeper, start = stack.pop()
            report(start, i + 1, deeper)
        if reach >= 0 and (not stack or stack[-1][0] < reach):
            stack.append((reach, start))
    return list(zip(left, right))


def _contents(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each piece's text."""
    return np.fromiter((xxhash.xxh3_64_intdigest(text[s:e]) for s, e in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts))


def _blocks(documents: DataFrame, length: int) -> DataFrame:
    """The texts that can hold repeats, packed into compressed blocks: each different one of a block once, with its times."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES):
            times = Counter(t for t in utf8(batch.column("text")) if t and len(t) >= length)
            if times:
                columns = [uuid.uuid4().bytes], [pa.compress(b"".join(times), "zstd", asbytes=True)], [list(map(len, times))], [list(times.values())]
                kinds = pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["block", "texts", "lengths", "times"])

    texts = documents.select(F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(packed, "block binary, texts binary, lengths array<int>, times array<int>")


def _unpacked(block: dict) -> Iterator[tuple[bytes, int]]:
    """Each text of a block with its times."""
    joined, at = pa.decompress(block["texts"], sum(block["lengths"]), "zstd", asbytes=True), 0
    for size, times in zip(block["lengths"], block["times"]):
        yield joined[at : at + size], times
        at += size


def _repeated_anchors(blocks: DataFrame, tables: RunTables, length: int) -> DataFrame:
    """(block, anchor, differ): the anchors that have several pieces anywhere, and whether these differ, for each block that has them.

    Only hashes travel. A block sends at most two rows for an anchor, its
    smallest and its largest content, so no anchor gathers a row per document.
    """

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            found = []
            for text, times in _unpacked(block):
                hashes, _, starts, ends = pieces(text, length)
                found += [np.stack([hashes, _contents(text, starts, ends)])] * min(times, 2)
            hashes, contents = np.concatenate(found, axis=1)
            order = np.lexsort((contents, hashes))
            hashes, contents = hashes[order], contents[order]
            new = hashes[1:] != hashes[:-1]
            ends = np.r_[True, new] | np.r_[new, True]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block["block"]] * int(ends.sum()), pa.binary()), pa.array(hashes[ends].view(np.int64)), pa.array(contents[ends].view(np.int64))],
                ["block", "anchor", "content"],
            )

    anchors = tables.write(blocks.mapInArrow(seen, "block binary, anchor long, content long"))
    several = anchors.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("differ")).where("n > 1")
    return anchors.select("block", "anchor").join(several.select("anchor", "differ"), "anchor")


def _compared(found: DataFrame, length: int) -> DataFrame:
    """(anchor, content, low, high): which part of each piece is a repeat, from suffix arrays of whole anchors."""

    def compared(table: pa.Table) -> pa.Table:
        pieces_of: dict[int, dict[int, list]] = {}
        for batch in table.select(["anchor", "content", "at", "bytes", "times"]).to_batches():
            for anchor, content, at, text, times in zip(*(c.to_pylist() for c in batch.columns)):
                pieces_of.setdefault(anchor, {}).setdefault(content, [at, text, 0])[2] += times
        rows = []
        for anchor, found in pieces_of.items():
            reach = repeat_extents([t[:at][::-1] for at, t, _ in found.values()], [t[at:] for at, t, _ in found.values()], length)
            for (content, (at, text, times)), (left, right) in zip(found.items(), reach):
                if times > 1:
                    rows.append((anchor, content, 0, len(text)))
                elif right:
                    rows.append((anchor, content, at - left, at + right))
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 4)], ["anchor", "content", "low", "high"])

    size = found.agg(F.sum(F.length("bytes"))).first()[0] or 0
    parts = max(int(found.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // GROUP_BYTES + 1)
    return found.withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(parts))).groupBy("part").applyInArrow(compared, "anchor long, content long, low long, high long")


def _counted(found: DataFrame, length: int) -> DataFrame:
    """The same as ``_compared`` for anchors with very many surroundings, which no single task could hold.

    Every string of ``length`` bytes in their pieces is counted by its hash, in as many tasks as it takes.
    """

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bytes", 1 << 18):
            hashes = [_string_hashes(np.frombuffer(t, np.uint8), length) for t in batch.column("bytes").to_pylist()]
            rows = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
            columns = [batch.column(c).take(pa.array(rows)) for c in ("anchor", "content", "times")]
            starts = np.concatenate([np.arange(len(h)) for h in hashes])
            yield pa.RecordBatch.from_arrays([*columns, pa.array(starts), pa.array(np.concatenate(hashes).view(np.int64))], ["anchor", "content", "times", "start", "string"])

    different = found.groupBy("anchor", "content").agg(F.first("bytes").alias("bytes"), F.sum("times").alias("times"))
    all_strings = different.mapInArrow(strings, "anchor long, content long, times long, start long, string long")
    repeated = all_strings.groupBy("anchor", "string").agg(F.sum("times").alias("n")).where("n > 1").select("anchor", "string")
    return all_strings.join(repeated, ["anchor", "string"]).groupBy("anchor", "content").agg(F.min("start").alias("low"), (F.max("start") + length).alias("high"))


def repeated_spans(documents: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """(print, spans): for each distinct text with repeats, the byte ranges [start, end) that repeated strings cover.

    ``print`` is the 128-bit xxh3 digest of the text's bytes. Documents with
    equal texts have equal spans. Where all pieces of an anchor are alike,
    they are repeats as they are; only the others' texts are compared, in one
    task for each anchor, or in many if it has over ``crowded`` surroundings.
    """
    tables = RunTables("repeats")
    blocks = tables.write(_blocks(documents, length))

    def placed(left: pa.Table, right: pa.Table) -> pa.Table:
        """Ranges that are repeats for certain, without an anchor, and pieces to compare, whose text stands in one row of the block."""
        anchors, first = np.unique(right.column("anchor").to_numpy().view(np.uint64), return_index=True)
        differing, rows, texts_of = right.column("differ").to_numpy()[first].astype(bool), [], {}
        for text, times in (t for block in left.to_pylist() if len(anchors) for t in _unpacked(block)):
            hashes, places, starts, ends = pieces(text, length)
            at = np.minimum(np.searchsorted(anchors, hashes), len(anchors) - 1)
            several = anchors[at] == hashes
            differ, alike = several & differing[at], several & ~differing[at]
            name = xxhash.xxh3_128_digest(text)
            run = np.flatnonzero(alike & ~np.r_[False, alike[:-1]]), np.flatnonzero(alike & ~np.r_[alike[1:], False])
            rows += [[name, s, e, *[None] * 5] for s, e in zip(starts[run[0]].tolist(), ends[run[1]].tolist())]
            starts, ends = starts[differ], ends[differ]
            contents = _contents(text, starts, ends).view(np.int64)
            for s, e, h, c, a in zip(*(x.tolist() for x in (starts, ends, hashes[differ].view(np.int64), contents, places[differ]))):
                row = [name, s, e, h, c, None, None, None]
                if (h, c) not in texts_of:
                    row[5:], texts_of[h, c] = [a - s, text[s:e], 0], row
                texts_of[h, c][7] += times
                rows.append(row)
        kinds = pa.binary(), *[pa.int64()] * 4, pa.int32(), pa.binary(), pa.int64()
        names = ["print", "start", "end", "anchor", "content", "at", "bytes", "times"]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 8, kinds)], names)

    marked = _repeated_anchors(blocks, tables, length)
    places = tables.write(blocks.groupBy("block").cogroup(marked.groupBy("block")).applyInArrow(
        placed, "print binary, start long, end long, anchor long, content long, at int, bytes binary, times long"
    ))
    tables.drop(blocks)
    surroundings = places.where("bytes is not null").select("anchor", "content", "at", "bytes", "times")
    large = tables.write(surroundings.groupBy("anchor").count().where(F.col("count") > crowded).select("anchor"))
    repeats = tables.write(_compared(surroundings.join(large, "anchor", "left_anti"), length).union(_counted(surroundings.join(large, "anchor"), length)))
    found = places.where("anchor is null").select("print", "start", "end").union(
        places.select("print", "start", "anchor", "content").join(repeats, ["anchor", "content"]).select("print", F.col("start") + F.col("low"), F.col("start") + F.col("high"))
    )
    return found.groupBy("print").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def without_repeats(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the union of ``spans``, and the number of runs removed."""
    kept, runs, at = [], 0, 0
    last = -1
    for start, end in sorted(spans):
        if start > last:
            runs += 1
            kept.append(text[at:start])
        last = max(last, end)
        at = last
    return b"".join(kept) + text[at:], runs


def remove_repeats(documents: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) for every row of ``documents`` (doc_id, text).

    A byte goes when a string of ``length`` bytes that covers it starts
    anywhere else too; strings never cross documents. A null text is empty.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    spans = repeated_spans(documents, length, crowded)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = pa.array([xxhash.xxh3_128_digest(t or b"") for t in utf8(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], ["doc_id", "text", "print"])

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, lists = [t or b"" for t in utf8(batch.column("text"))], batch.column("spans").to_pylist()
            kept, runs = zip(*(without_repeats(t, [(s["start"], s["end"]) for s in l or []]) for t, l in zip(texts, lists)))
            sizes = [len(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([n - len(k) for n, k in zip(sizes, kept)], pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    source = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return (
        source.mapInArrow(named, f"doc_id {id_type}, text string, print binary").join(spans, "print", "left").select("doc_id", "text", "spans")
        .mapInArrow(removed, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
    )
