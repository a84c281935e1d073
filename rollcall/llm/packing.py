"""Packing token sequences: cutting documents into pieces and placing the pieces in as few sequences as possible.

Best-fit decreasing takes pieces from the longest to the shortest and puts each
into the open sequence with the least room that still holds it. Pieces of one
length are interchangeable, so the placement is worked out from the number of
pieces of each length (at most ``capacity`` numbers) for whole runs of equal
pieces and equal sequences at a time; a segment tree over the remaining room
finds the tightest open sequence in logarithmic time. Spark then numbers the
pieces of each length and looks their places up.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.tables import RunTables, slices, utf8

CAPACITY = 2048
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_BLANKS = re.compile(r"\s{1000}")
_encoders: dict[bytes, object] = {}


def _encoder(ranks: bytes):
    """The tokenizer of a rank file, built once per worker process."""
    import tiktoken

    if ranks not in _encoders:
        table = {base64.b64decode(t): int(i) for t, i in map(bytes.split, ranks.splitlines())}
        _encoders[ranks] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    return _encoders[ranks]


def _ids(encoder, text: str) -> list[int]:
    """The token ids of a text. One with a long run of blanks is split here, as the encoder's own search gives up on such runs."""
    if not _LONG_BLANKS.search(text):
        return encoder.encode_ordinary(text)
    import regex

    return [i for part in regex.findall(SPLIT_PATTERN, text) for i in encoder._encode_single_piece(part)]


def cut_documents(documents: DataFrame, rank_file: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of every text: doc_id, piece, start, length, ids (little-endian 32-bit ids).

    A document is its token ids and ``end_id``. Only documents longer than
    ``capacity`` are cut; their first piece is the shorter one, so that all
    others fill a sequence. A null text counts as empty and is one piece.
    ``rank_file`` holds a byte-level vocabulary as base64 tokens and ranks.
    """
    with open(rank_file, "rb") as f:
        ranks = documents.sparkSession.sparkContext.broadcast(f.read())  # under a megabyte
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in slices(batches, "text"):
            rows, pieces, starts, lengths, ids = [], [], [], [], []
            for row, text in enumerate(utf8(batch.column("text"))):
                tokens = np.array([*_ids(encoder, (text or b"").decode("utf-8", "replace")), end_id], "<u4")
                first = len(tokens) % capacity or capacity
                edges = [0, *range(min(first, len(tokens)), len(tokens) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    ids.append(tokens[start:end].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {id_type}, piece int, start long, length long, ids binary"
    )


class _Room:
    """Segment tree over room left: finds the least room of at least so much that some sequence has."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = bytearray(2 * self.leaves)

    def mark(self, room: int, used: bool) -> None:
        node = room + self.leaves
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] | self.used[2 * node + 1]

    def tightest(self, least: int) -> int | None:
        node = least + self.leaves
        if self.used[node]:
            return least
        while node > 1:
            if node % 2 == 0 and self.used[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.used[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def place_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> dict[int, np.ndarray]:
    """Best-fit decreasing for ``counts`` pieces of each length.

    Returns per length rows of (first piece, first sequence, offset): from
    that piece on, each next piece goes to the next sequence at that offset.
    """
    room, runs = _Room(capacity), {}  # runs: room left -> [first sequence, how many]
    opened, moves = 0, {}

    def put(left: int, first: int, many: int) -> None:
        if many and left:
            runs.setdefault(left, []).append((first, many))
            room.mark(left, True)

    for length in sorted(counts, reverse=True):
        done, total, out = 0, counts[length], []
        while done < total:
            left = room.tightest(length)
            if left is None:
                many = -(-(total - done) // (capacity // length))
                put(capacity, opened, many)
                opened += many
                continue
            first, many = runs[left].pop()
            if not runs[left]:
                room.mark(left, False)
            each = left // length  # a sequence that took one stays the tightest while it has room
            full = min(many, (total - done) // each)
            for k in range(each if full else 0):
                out.append((done, first, capacity - left + k * length))
                done += full
            part = total - done if full < many else 0
            for k in range(part):
                out.append((done, first + full, capacity - left + k * length))
                done += 1
            put(left - each * length, first, full)
            put(left - part * length, first + full, 1 if part else 0)
            put(left, first + full + (part > 0), many - full - (part > 0))
        moves[length] = np.array(out, np.int64)
    return moves


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with sequence_id and offset; existing columns of these names are replaced.

    Lengths are 1 to ``capacity``. Equal rows each get a place of their own.
    ``pieces`` is read twice and should be a stored table. Its binary columns
    count by their hash in the order of pieces, so they are dealt out only for
    a caller who returns them.
    """
    pieces = pieces.drop("sequence_id", "offset")
    tasks = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(max(256, 4 * tasks)))  # one length may be that of most pieces
    dealt = pieces.groupBy("length", salt.alias("salt")).agg(F.count("*").alias("n"))
    counts = {int(r["length"]): int(r["n"]) for r in dealt.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    moves = place_lengths(counts, capacity)
    earlier = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.select("length", "salt", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    binary = [name for name, kind in pieces.dtypes if kind == "binary"]
    order = Window.partitionBy("length", "salt").orderBy(*[c for c in pieces.columns if c not in ("length", *binary)], "_content")
    numbered = (
        pieces.withColumn("salt", salt)
        .withColumn("_content", F.xxhash64(F.lit(0), *binary))
        .withColumn("_number", F.row_number().over(order) - 1)
        .join(starts, ["length", "salt"])
        .select(*pieces.columns, (F.col("_number") + F.col("first")).alias("_number"))
    )

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        lengths, numbers = lengths.to_numpy(), numbers.to_numpy()
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for length in np.unique(lengths):
            here, table = lengths == length, moves[int(length)]
            row = table[np.searchsorted(table[:, 0], numbers[here], side="right") - 1]
            sequence[here] = row[:, 1] + numbers[here] - row[:, 0]
            offset[here] = row[:, 2]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    return numbered.withColumn("_place", place("length", "_number")).select(*pieces.columns, "_place.*")


def packed_documents(documents: DataFrame, rank_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The token pieces of all documents with their ids, a checksum of these, and the sequence and offset where each piece goes.

    The pieces of a sequence in order of ``offset`` are its token ids without a gap.
    """
    pieces = cut_documents(documents, rank_file, capacity=capacity)
    return pack(RunTables("packing").write(pieces.withColumn("ids_crc32", F.crc32("ids"))), capacity)
