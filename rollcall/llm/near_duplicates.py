"""Near-duplicate documents: circulant MinHash finds candidates, whole shingle sets confirm them.

Two permutations give all coordinates of a signature. The first scatters the
shingles over the 32-bit numbers; coordinate k is the smallest value that the
second gives to the scattered shingles after a circular shift by k steps. Rows
of coordinates form bands, and documents that agree in a band may be alike.

1. Documents with equal shingle sets form one class, which its smallest id stands for.
2. Classes that share bands, directly or in a chain, form candidate groups.
3. Inside a group, links are followed from set to set: each set is compared
   exactly with those not reached yet, so a tight group costs few comparisons.

A group too large for one task is dealt into blocks. Each block also gets the
group's first sets, which ties the blocks together. The sets that this leaves
outside the group's largest part are then compared with every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.components import connected_components
from rollcall.llm.tables import RunTables, slices, utf8
from rollcall.llm.words import ngram_hashes, shingle_set

SHINGLE = 5
PERCENT = 75
BANDS, ROWS = 32, 4  # a pair at the least similarity shares no band once in 190,000 times
BLOCK = 4096  # most sets of a group in one task
_SHIFT = np.uint32(0x9E3779B1)


def _permuted(x: np.ndarray) -> np.ndarray:
    """The second permutation: a one-to-one map of the 32-bit numbers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash of a non-empty set of shingle hashes (already scattered by the first permutation)."""
    shifts = np.arange(size, dtype=np.uint32) * _SHIFT
    scattered = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(size, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(scattered), 1024):
        np.minimum(least, _permuted(scattered[start : start + 1024, None] + shifts).min(axis=0), out=least)
    return least


def band_keys(shingles: np.ndarray) -> np.ndarray:
    rows = signature(shingles).reshape(BANDS, ROWS).astype(np.uint64)
    rows[:, 0] += np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(32)  # bands never meet one another
    return np.array([ngram_hashes(r, ROWS)[0] for r in rows]).view(np.int64)


def _signatures(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a fingerprint of the shingle set (null for an empty one) and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, prints, keys, known = [], [], [], {}
            for text in utf8(batch.column("text")):
                shingles = shingle_set(text, SHINGLE)
                sizes.append(len(shingles))
                prints.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                if len(shingles) and prints[-1] not in known:
                    known[prints[-1]] = band_keys(shingles)
                keys.append(known.get(prints[-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "print", "bands"],
            )

    return documents.mapInArrow(run, "doc_id long, n_shingles long, print binary, bands array<long>")


def follow_links(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all sets of enough similarity: a spanning forest of the exact similarity graph."""
    left = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(flat, np.cumsum(sizes)[:-1])
    links, reached = [], []
    inside = np.zeros(len(names), bool)
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
            continue
        here = reached.pop()
        near = left[(100 * np.minimum(sizes[left], sizes[here]) >= percent * np.maximum(sizes[left], sizes[here]))]
        if not len(near):
            continue
        inside[parts[here]] = True
        common = np.add.reduceat(inside[np.concatenate([parts[i] for i in near])], np.r_[0, np.cumsum(sizes[near])[:-1]], dtype=np.int64)
        inside[parts[here]] = False
        found = near[100 * common >= percent * (sizes[near] + sizes[here] - common)]
        links += [(int(here), int(i)) for i in found]
        reached += list(found)
        left = left[~np.isin(left, found)]
    return links


def _links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Exact links (a, b) between members (id, part) of the same part."""

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [shingle_set(t, SHINGLE) for t in utf8(batch.column("text"))]
            right = [i for i, s in enumerate(sets) if len(s) and xxhash.xxh3_128_digest(s.tobytes()) == batch.column("print")[i].as_py()]
            kept = batch.take(pa.array(right, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [kept.column("part"), kept.column("id"), pa.array([sets[i].tobytes() for i in right], pa.binary())], ["part", "id", "shingles"]
            )

    def linked(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table.column("id").to_numpy(), return_index=True)  # an id may stand on several equal rows
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").take(pa.array(first)).to_pylist()]
        found = np.array(follow_links(sets), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    return (
        texts.join(members, texts["doc_id"] == members["id"]).select("part", "id", "print", "text")
        .mapInArrow(shingled, "part string, id long, shingles binary")
        .groupBy("part").applyInArrow(linked, "a long, b long")
    )


def near_duplicates(documents: DataFrame, block: int = BLOCK) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``documents`` (doc_id, text, ...).

    A component is all documents that links of at least 75 percent common
    5-word shingles connect; its smallest id names it and is kept. Texts
    without words are linked with nothing. Rows without an id are kept and
    have no component. Rows that repeat an id with the same text share its result.
    """
    tables = RunTables("near_duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = tables.write(_signatures(texts))
    classes = tables.write(
        signed.where("print is not null and doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    )
    keyed = classes.select("id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    groups = tables.write(
        connected_components(keyed.join(shared, "band").where("id > first").select("id", "first"))
        .join(classes.select("id", "print"), "id")
        .select("id", "print", F.col("component").alias("g"))
    )
    sizes = groups.groupBy("g").agg(F.count("*").alias("n"))
    sized = groups.join(sizes, "g")
    blocks = F.ceil(F.col("n") / block).cast("int")
    place = F.pmod(F.xxhash64("id"), blocks)
    ranked = F.row_number().over(Window.partitionBy("g", place).orderBy("id"))
    part = lambda b: F.concat_ws(":", "g", b)
    own = sized.select("id", "print", "n", "g", ranked.alias("r"), part(place).alias("part"), blocks.alias("blocks"))
    # The first sets of a large group's first block go to all its blocks.
    ties = own.where((F.col("n") > block) & (F.col("r") <= 16) & F.col("part").endswith(":0")).select(
        "id", "print", F.explode(F.transform(F.sequence(F.lit(1), F.col("blocks") - 1), lambda b: F.concat_ws(":", F.col("g"), b))).alias("part")
    )
    links = tables.write(_links(own.select("id", "print", "part").union(ties), texts))
    large = sized.where(F.col("n") > block)
    if large.take(1):
        reached = connected_components(links)
        state = tables.write(
            large.join(reached, "id", "left").withColumn("component", F.coalesce("component", "id"))
        )
        largest = state.groupBy("g", "component").agg(F.count("*").alias("m")).groupBy("g").agg(F.max_by("component", "m").alias("main"))
        rest = state.join(largest, "g").where("component != main")
        left = tables.write(rest.select("id", "print", "g", "n", F.pmod(F.xxhash64("id"), F.ceil(F.count("*").over(Window.partitionBy("g")) / block)).alias("slice")))
        slices_of = left.select("g", "slice").distinct()
        against = state.join(slices_of, "g").select("id", "print", F.concat_ws(":", "g", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / block)), "slice").alias("part"))
        each = F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / block).cast("int") - 1))
        probes = left.select("id", "print", "g", "slice", each.alias("b")).select("id", "print", F.concat_ws(":", "g", "b", "slice").alias("part"))
        links = links.union(_links(against.union(probes).distinct(), texts))
    found = tables.write(connected_components(links).join(classes.select("id", "print"), "id").select("print", "component"))
    by_print = classes.select("print", "id").join(found, "print", "left").select(F.col("print").alias("p"), F.coalesce("component", "id").alias("component"))
    by_print = tables.write(by_print)
    component = F.when(F.col("print").isNull(), F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component"))
    return (
        signed.join(by_print, F.col("print") == F.col("p"), "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
