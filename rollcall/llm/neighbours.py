"""Approximate nearest neighbours: a neighbour graph by NN-descent, searched greedily.

The graph starts from blocks of vectors that lie on the same sides of random
planes. Each round then joins every vector with the neighbours of its
neighbours and keeps the nearest ones, until the edges get hardly shorter. A
search walks the graph from each query's entry points: the nearest vectors
found so far are expanded into their neighbours until none of them is new.
Queries take part in the blocks, so each enters the graph near itself, in
however many separate clusters the vectors lie.

The way is found with vectors in half precision, moved to the middle of the
data and scaled to its spread first; results are measured on the original
ones. Equal vectors are one node of the graph, however many there are, and are
spread out again in the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.tables import RunTables

DEGREE = 20
PLANES = 20
TREES = 10
BLOCK = 1000  # vectors compared with one another at the start
ROUNDS = 6
GAIN = 0.1  # a round that adds less to what all rounds have shortened the edges by is the last
CLOSEST = 6  # most edges that one common neighbour gives a vector in a round
BEAM = 160  # a walk ends when a step leaves the nearest half of these as it was
SAMPLE = 512  # vectors that tell where the data lies; all queries may enter at them
EDGES = "array<struct<dist: float, near: long>>"


def distance(a: Column, b: Column) -> Column:
    """Euclidean distance of two arrays, in double precision."""
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x.cast("double") - y) * (x.cast("double") - y)), F.lit(0.0), lambda s, x: s + x))


def usable(vectors: DataFrame) -> DataFrame:
    """id, v and bits of the rows with an id and a vector that is finite and not zero; equal vectors have equal ``bits``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.greater(pc.fill_null(pc.list_value_length(batch.column("v")), 0), 0))
            x = _matrix(batch.column("v")) + 0.0 if batch.num_rows else np.empty((0, 1))
            right = np.isfinite(x).all(axis=1) & (x != 0).any(axis=1)
            kept = batch.filter(pa.array(right))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array([row.tobytes() for row in x[right]], pa.binary())], ["id", "v", "bits"])

    named = vectors.toDF("id", "v").where("id IS NOT NULL")
    kinds = [named.schema[c].dataType.simpleString() for c in ("id", "v")]
    return named.mapInArrow(run, f"id {kinds[0]}, v {kinds[1]}, bits binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(False).astype(np.float64).reshape(len(column), -1)


class _Frame:
    """Where the vectors lie, from a bounded sample of them; brings vectors to half precision."""

    def __init__(self, nodes: DataFrame):
        rows = nodes.orderBy(F.xxhash64("id")).limit(SAMPLE).collect()
        x = np.array([r.v for r in rows], np.float64) if rows else np.empty((0, 1))
        self.ids = np.array([r.id for r in rows], np.int64)
        self.middle = x.mean(axis=0) if len(rows) else 0.0
        self.scale = max(float(np.abs(x - self.middle).max(initial=0)), 1e-300)
        self.halves = self.half(x)

    def half(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.middle) / self.scale * 16, -60_000, 60_000).astype(np.float16)


def _halves(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(len(column), -1).astype(np.float32)


def _apart(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distances row by row; a pair has exactly the same one wherever it is measured."""
    return np.sqrt(((x - y) ** 2).sum(axis=1))


def _squares(x: np.ndarray) -> np.ndarray:
    sums = (x**2).sum(1)
    return np.maximum(sums[:, None] + sums - 2 * x @ x.T, 0)


def _lists(every: np.ndarray, ids: np.ndarray, near: np.ndarray, dist: np.ndarray, most: int) -> pa.ListArray:
    """For each of the sorted ids in ``every`` its ``most`` nearest different neighbours."""
    order = np.lexsort((near, dist, ids))
    ids, near, dist = ids[order], near[order], dist[order]
    new = np.r_[True, (np.diff(ids) != 0) | (np.diff(near) != 0)][: len(ids)]
    ids, near, dist = ids[new], near[new], dist[new]
    kept = np.arange(len(ids)) - np.searchsorted(ids, ids) < most
    ids, near, dist = ids[kept], near[kept], dist[kept]
    ends = np.searchsorted(ids, every, side="right")
    edges = pa.StructArray.from_arrays([pa.array(dist.astype(np.float32)), pa.array(near.astype(np.int64))], ["dist", "near"])
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), edges)


def _merged(rows: DataFrame, parts: int, most: int) -> DataFrame:
    """id, asks, half and the ``most`` nearest of all edges in the rows (id, asks, half, edges) of each id; ``half`` stands in one of them."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        known = table.filter(pc.is_valid(table.column("half"))).sort_by("id")
        edges = table.column("edges").combine_chunks()
        ids = np.repeat(table.column("id").to_numpy(), edges.value_lengths().to_numpy(False))
        flat = edges.flatten()
        lists = _lists(known.column("id").to_numpy(), ids, flat.field("near").to_numpy(False), flat.field("dist").to_numpy(False), most)
        return pa.table([known.column("id"), known.column("asks"), known.column("half"), lists], ["id", "asks", "half", "edges"])

    part = F.pmod(F.xxhash64("id"), F.lit(parts)) * 2 + F.col("asks").cast("int")
    return rows.select("id", "asks", "half", "edges", part.alias("part")).groupBy("part").applyInArrow(run, f"id long, asks boolean, half binary, edges {EDGES}")


def _start(nodes: DataFrame, queries: DataFrame, frame: _Frame, parts: int, degree: int) -> DataFrame:
    """id, asks, half, edges: first neighbours of all vectors, from blocks along several orders of random planes.

    ``asks`` marks the rows of ``queries``; no edge leads to one of them.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = frame.half(_matrix(batch.column("v")))
            planes = np.random.default_rng(7).standard_normal((x.shape[1], TREES * PLANES)).astype(np.float32)
            sides = (x.astype(np.float32) @ planes > 0).reshape(len(x), TREES, PLANES) @ (1 << np.arange(PLANES)[::-1])
            half = pa.array([row.tobytes() for row in x], pa.binary())
            for tree in range(TREES):
                code = pa.array((tree << PLANES) + sides[:, tree])
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("asks"), half, code], ["id", "asks", "half", "code"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(max(0, min(start, batch.num_rows - BLOCK)), BLOCK)
                ids, x, asks = part.column("id").to_numpy(), _halves(part.column("half")), part.column("asks").to_numpy(False)
                squares = _squares(x)
                squares[:, asks] = np.inf
                squares[(ids[:, None] == ids) & (asks[:, None] == asks)] = np.inf
                many = min(degree // 2, len(ids))
                near = np.argpartition(squares, many - 1, axis=1)[:, :many]
                here = np.repeat(np.arange(len(ids)), many)
                near = near.ravel()
                found = np.isfinite(squares[here, near])
                here, near = here[found], near[found]
                for kind in (False, True):
                    own = asks[here] == kind
                    named = np.unique(ids[here[own]])
                    edges = _lists(named, ids[here[own]], ids[near[own]], _apart(x[here[own]], x[near[own]]), degree)
                    yield pa.RecordBatch.from_arrays([pa.array(named), pa.array([kind] * len(named), pa.bool_()), pa.nulls(len(named), pa.binary()), edges], ["id", "asks", "half", "edges"])

    rows = nodes.select("id", F.col("v").cast("array<double>").alias("v"), F.lit(False).alias("asks"))
    codes = rows.union(queries.select("id", F.col("v").cast("array<double>"), F.lit(True))).mapInArrow(coded, "id long, asks boolean, half binary, code long")
    ordered = codes.repartitionByRange("code", "id").sortWithinPartitions("code", "id").select("id", "asks", "half")
    found = ordered.mapInArrow(compared, f"id long, asks boolean, half binary, edges {EDGES}")
    alone = codes.where(F.col("code") < 1 << PLANES).select("id", "asks", "half", F.array().cast(EDGES).alias("edges"))
    return _merged(alone.union(found), parts, degree)


def _members(graph: DataFrame, degree: int) -> DataFrame:
    """centre and id: the neighbours of every vector in both directions; of those that point to it, the nearest ``degree``."""
    edges = graph.select("id", F.explode("edges").alias("e")).select("id", "e.near", "e.dist")
    order = Window.partitionBy("near").orderBy("dist", "id")
    back = edges.withColumn("r", F.row_number().over(order)).where(F.col("r") <= degree).select(F.col("near").alias("centre"), "id")
    return back.union(edges.select(F.col("id").alias("centre"), F.col("near").alias("id")))


def _descend(graph: DataFrame, parts: int, degree: int) -> DataFrame:
    """id and edges between neighbours of a common vector that are shorter than the longest ones known."""

    def joined(table: pa.Table) -> pa.Table:
        table = table.sort_by("centre")
        centre, ids, limit = (table.column(c).to_numpy() for c in ("centre", "id", "longest"))
        x = _halves(table.column("half"))
        number = np.unique(ids, return_inverse=True)[1]
        borders = np.flatnonzero(np.r_[True, centre[1:] != centre[:-1], True])
        one, two = [], []
        for a, b in zip(borders, borders[1:]):
            squares = np.where(ids[a:b, None] == ids[a:b], np.inf, _squares(x[a:b]))
            many = min(CLOSEST, b - a)
            there = np.argpartition(squares, many - 1, axis=1)[:, :many]
            here, column = np.nonzero(np.take_along_axis(squares, there, 1) < limit[a:b, None] ** 2)
            one.append(here + a)
            two.append(there[here, column] + a)
        one, two = np.concatenate(one), np.concatenate(two)
        pairs = np.unique(number[one] * len(ids) + number[two], return_index=True)[1]
        one, two = one[pairs], two[pairs]
        named = np.unique(ids[one])
        return pa.table([pa.array(named), _lists(named, ids[one], ids[two], _apart(x[one], x[two]), degree)], ["id", "edges"])

    longest = F.when(F.size("edges") < degree, F.lit(float("inf"))).otherwise(F.element_at("edges", -1)["dist"]).cast("float")
    known = graph.select("id", "half", longest.alias("longest"))
    members = _members(graph, degree).union(graph.select(F.col("id").alias("centre"), "id")).join(known, "id")
    return members.withColumn("part", F.pmod(F.xxhash64("centre"), F.lit(parts))).groupBy("part").applyInArrow(joined, f"id long, edges {EDGES}")


def neighbour_graph(nodes: DataFrame, queries: DataFrame, frame: _Frame, degree: int = DEGREE, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """id, half and edges to about the ``degree`` nearest of each of ``nodes`` (id, v), and the same for ``queries`` (id, v).

    All ids and vectors of ``nodes`` are distinct. A query's edges are its entry points and may miss nearer nodes.
    """
    tables = RunTables("neighbours")
    parts = nodes.count() // 500 + 1
    first = tables.write(_start(nodes, queries, frame, parts, degree))
    graph, asked = first.where("not asks"), first.where("asks")
    length = lambda g: g.agg(F.sum(F.aggregate("edges", F.lit(0.0), lambda s, e: s + e["dist"])) / F.sum(F.size("edges"))).first()[0] or 0.0
    began = before = length(graph)
    for _ in range(rounds if began else 0):
        more = _descend(graph, parts, degree).select("id", F.lit(False).alias("asks"), F.lit(None).cast("binary").alias("half"), "edges")
        new = tables.write(_merged(graph.union(more), parts, degree))
        tables.drop(graph)
        graph, now = new, length(new)
        if before - now <= GAIN * (began - now):
            break
        before = now
    return graph, asked


def search_graph(asked: DataFrame, graph: DataFrame, frame: _Frame, beam: int = BEAM) -> DataFrame:
    """query, id, dist: about the ``beam`` nearest nodes of ``graph`` that a greedy walk finds for each of ``asked`` (id, half, edges).

    The walk enters at the query's edges and at the nearest of some nodes that all queries share. Distances are approximate.
    """
    state = "query long, q binary, ids array<long>, dist array<float>, fresh array<long>"

    def entered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = frame.halves.astype(np.float32)
        for batch in batches:
            fresh = []
            for q, near in zip(_halves(batch.column("half")) if batch.num_rows else (), batch.column("near").to_pylist()):
                fresh.append([*{*near, *frame.ids[np.argsort(((shared - q) ** 2).sum(1))[:8]].tolist()}])
            none = [[]] * batch.num_rows
            columns = [batch.column("id"), batch.column("half"), pa.array(none, pa.list_(pa.int64())), pa.array(none, pa.list_(pa.float32())), pa.array(fresh, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["query", "q", "ids", "dist", "fresh"])

    def walked(now: pa.Table, met: pa.Table) -> pa.Table:
        row = now.to_pylist()[0]
        old = np.array(row["ids"], np.int64)
        new = met.filter(pa.array(~np.isin(met.column("id").to_numpy(), old))) if met.num_rows else met
        dist = np.array(row["dist"], np.float32)
        ids, near = old, []
        if new.num_rows:
            x = _halves(new.column("half"))
            ids = np.r_[old, new.column("id").to_numpy()]
            dist = np.r_[dist, _apart(x, np.frombuffer(row["q"], np.float16).astype(np.float32))]
            best = np.lexsort((ids, dist))[:beam]
            added = best[best >= len(old)] - len(old)
            if (best[: beam // 2] >= len(old)).any():
                near = new.column("near").take(pa.array(added)).combine_chunks().flatten().to_numpy()
            ids, dist = ids[best], dist[best]
        fresh = np.setdiff1d(near, ids).astype(np.int64)
        lists = [pa.array([v], pa.list_(t)) for v, t in ((ids, pa.int64()), (dist, pa.float32()), (fresh, pa.int64()))]
        return pa.table([now.column("query"), now.column("q"), *lists], ["query", "q", "ids", "dist", "fresh"])

    tables = RunTables("search")
    around = _members(graph, DEGREE).select(F.col("centre").alias("id"), F.lit(None).cast("binary").alias("half"), F.col("id").alias("near"))
    around = around.union(graph.select("id", "half", F.lit(None).cast("long")))
    around = tables.write(around.groupBy("id").agg(F.max("half").alias("half"), F.collect_set("near").alias("near")))
    now = tables.write(asked.select("id", "half", F.col("edges.near").alias("near")).mapInArrow(entered, state))
    while not now.where(F.size("fresh") > 0).isEmpty():
        met = now.select(F.col("query").alias("asker"), F.explode("fresh").alias("id")).join(around, "id")
        new = tables.write(now.groupBy("query").cogroup(met.groupBy("asker")).applyInArrow(walked, state))
        tables.drop(now)
        now = new
    found = now.select("query", F.explode(F.arrays_zip("ids", "dist")).alias("f"))
    return found.select("query", F.col("f.ids").alias("id"), F.col("f.dist").alias("dist"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score: the ``most`` nearest of ``vectors`` for each row of ``queries``, both (id, vector).

    Score is the Euclidean distance in double precision; equal distances rank
    by id. A query that is itself one of the vectors does not find itself.
    Rows without an id, and vectors that are null, zero or not finite, take no
    part. All vectors have the same number of components. Repeated rows count once.
    """
    tables = RunTables("nearest")
    same = Window.partitionBy("bits").orderBy("id")
    # Of equal vectors, no query can get more than these.
    alike = usable(vectors).dropDuplicates(["id"]).withColumn("r", F.row_number().over(same)).where(F.col("r") <= most + 1)
    alike = tables.write(alike.withColumn("node", F.min("id").over(Window.partitionBy("bits"))).drop("bits"))
    nodes, members = alike.where("r = 1").select("id", "v"), alike.select(F.col("node").alias("id"), F.col("id").alias("member"))
    wanted = tables.write(usable(queries).dropDuplicates(["id"]).drop("bits"))
    frame = _Frame(nodes)
    graph, asked = neighbour_graph(nodes, wanted, frame)
    order = Window.partitionBy("query").orderBy("dist", "id")
    found = search_graph(asked, graph, frame, max(BEAM, 4 * most)).withColumn("r", F.row_number().over(order)).where(F.col("r") <= 3 * most)
    exact = found.join(nodes, "id").join(wanted.toDF("query", "q"), "query").select("query", "id", distance(F.col("q"), F.col("v")).alias("dist"))
    order = Window.partitionBy("query").orderBy("dist", "member")
    return (
        exact.join(members, "id").where("member != query").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        .select(F.col("query").alias("query_id"), "rank", F.col("member").alias("vec_id"), F.col("dist").alias("score"))
    )
