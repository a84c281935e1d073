"""Whitening of embeddings: uncorrelated components of unit variance, from exact integer statistics.

Entries are rounded down to steps of 1/256, so that all sums are whole numbers
and come out the same in any order. The covariances follow from squares alone:
the variance of the sum of two dimensions, less their own variances, is twice
their covariance. Tasks add up the squared centred values of every dimension
and of every sum of two dimensions; the driver gets one number for each of
these, whatever the number of vectors, and computes the eigenvectors.

Squares are taken of values centred on the whole number next to the mean,
which keeps them small; the remaining fraction of the mean is taken out of the
sums afterwards, without rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.tables import RunTables

STEPS = 256  # per unit
ROWS = 1024  # vectors squared at a time
_SMALL = 1 << 25  # sums of two such numbers, squared and added up over ROWS vectors, fit 63 bits
_LONG = (1 << 63) - 1
_LOW = (1 << 60) - 1


@dataclass(frozen=True)
class Whitening:
    """n distinct vectors with the sums of their dimensions, and components by falling variance."""

    n: int
    sums: list[int]
    variances: np.ndarray  # of the components
    directions: np.ndarray  # one unit column for each component
    total: float  # variance of all dimensions together
    identity_error: float = 0.0  # how far the covariance of the whitened fit vectors is from the identity


def _whole(numbers) -> np.ndarray:
    """Whole numbers in 64 bits where they are small enough to add up, otherwise as Python's unbounded ones."""
    x = np.asarray(numbers)
    if x.size and max(int(x.max()), -int(x.min())) >= 1 << 61:
        return x.astype(object)
    return x.astype(np.int64)


def _steps(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are complete and finite, and these as whole numbers of steps, one row each."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(False)
    filled = np.flatnonzero(lengths)
    if len(np.unique(lengths[filled])) > 1:
        raise ValueError("embeddings have different numbers of components")
    values = column.take(pa.array(filled, pa.int64())).flatten().cast(pa.float64()).to_numpy(False)
    values = np.floor(STEPS * values.reshape(len(filled), -1 if len(filled) else 0))
    finite = np.isfinite(values).all(axis=1)
    return filled[finite], np.clip(values[finite], -(2.0**63), 2.0**63 - 1024).astype(np.int64)


def _packed(steps: np.ndarray) -> list[bytes]:
    """Each row in the fewest bytes a number that hold it, so that equal rows, and only those, are equal."""
    size = np.abs(steps.astype(np.float64)).max(axis=1, initial=0)
    return [row.astype("<i2" if s < 32_000 else "<i4" if s < 2e9 else "<i8").tobytes() for row, s in zip(steps, size)]


def _unpacked(rows: list[bytes], dimensions: int) -> np.ndarray:
    return np.array([np.frombuffer(r, f"<i{len(r) // dimensions}") for r in rows], np.int64).reshape(len(rows), dimensions)


def _summed(distinct: DataFrame, dimensions: int, measure) -> dict[tuple[int, int], int]:
    """Exact sums over all vectors of what ``measure`` gives for blocks of them, as ((i, j), whole number)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], int] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                for key, value in measure(_unpacked(batch.column("x").slice(start, ROWS).to_pylist(), dimensions)):
                    sums[key] = sums.get(key, 0) + int(value)
        keys = np.array([*sums], np.int32).reshape(-1, 2)
        halves = [[Decimal(v >> 60) for v in sums.values()], [Decimal(v & _LOW) for v in sums.values()]]  # neither outgrows a decimal
        columns = [pa.array(keys[:, 0]), pa.array(keys[:, 1]), *[pa.array(h, pa.decimal128(38, 0)) for h in halves]]
        yield pa.RecordBatch.from_arrays(columns, ["i", "j", "high", "low"])

    parts = distinct.mapInArrow(run, "i int, j int, high decimal(38,0), low decimal(38,0)")
    sums = parts.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    return {(r.i, r.j): (int(r.high) << 60) + int(r.low) for r in sums.collect()}


def _totals(x: np.ndarray) -> Iterator[tuple[tuple[int, int], int]]:
    """The sums of all dimensions, as (i, i); taken in halves, as whole ones may exceed 64 bits."""
    for i, (high, low) in enumerate(zip((x >> 32).sum(axis=0).tolist(), (x & 0xFFFFFFFF).sum(axis=0).tolist())):
        yield (i, i), (high << 32) + low


def _squares(centre: np.ndarray):
    """Measures the squares of every centred dimension, as (i, i), and of every sum of two of them, as (i, j)."""

    def measure(x: np.ndarray) -> Iterator[tuple[tuple[int, int], int]]:
        z = _whole(x) - centre
        if max(int(z.max()), -int(z.min())) >= _SMALL:
            z = z.astype(object)
        for i in range(z.shape[1]):
            yield (i, i), (z[:, i] ** 2).sum()
            for j, s in enumerate(((z[:, i : i + 1] + z[:, i + 1 :]) ** 2).sum(axis=0), i + 1):
                yield (i, j), s

    return measure


def fit_whitening(vectors: DataFrame, components: int | None = None) -> Whitening | None:
    """The whitening of the distinct vectors of ``vectors`` (one array column), or None without any.

    Null vectors, empty ones and those with null or non-finite entries take no
    part. All others have the same number of entries. The first ``components``
    components are kept, or all of them.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = _steps(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(_packed(x), pa.binary()), pa.array(np.full(len(x), x.shape[1], np.int32))], ["x", "dimensions"])

    tables = RunTables("whitening")
    distinct = tables.write(vectors.mapInArrow(packed, "x binary, dimensions int").distinct())
    seen = distinct.agg(F.count("*").alias("n"), F.min("dimensions").alias("least"), F.max("dimensions").alias("d")).first()
    if not seen.n:
        return None
    if seen.least != seen.d:
        raise ValueError("embeddings have different numbers of components")
    n, d, distinct = seen.n, seen.d, distinct.select("x")
    found = _summed(distinct, d, _totals)
    sums = [found[i, i] for i in range(d)]
    centre = [(2 * s + n) // (2 * n) for s in sums]
    squares = _summed(distinct, d, _squares(_whole(centre)))
    rest = [s - n * c for s, c in zip(sums, centre)]
    spread = {(i, j): n * s - (rest[i] + (rest[j] if i != j else 0)) ** 2 for (i, j), s in squares.items()}  # n * n * variance
    covariance = np.empty((d, d))
    for (i, j), s in spread.items():
        covariance[i, j] = covariance[j, i] = s / n**2 if i == j else (s - spread[i, i] - spread[j, j]) / (2 * n**2)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    fitted = Whitening(n, sums, variances[order], directions[:, order], float(np.trace(covariance)))
    error = _identity_error(distinct, fitted)
    tables.drop(distinct)
    return replace(fitted, identity_error=error)


def _centred(x: np.ndarray, model: Whitening) -> tuple[np.ndarray, list[int]]:
    """x less the whole part of the mean, and n times the fraction that is left to subtract."""
    whole, rest = zip(*(divmod(s, model.n) for s in model.sums))
    return _whole(x) - _whole(whole), rest


def _whitened(x: np.ndarray, model: Whitening) -> np.ndarray:
    """Centred rows along the components, each over its standard deviation; nan for a component that does not vary."""
    centred, rest = _centred(x, model)
    varies = model.variances > 1e-12 * model.total
    along = (centred.astype(np.float64) - np.array(rest, np.float64) / model.n) @ model.directions
    return along / np.sqrt(np.where(varies, model.variances, np.nan))


def _identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""
    dimensions = len(model.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            w = np.nan_to_num(_whitened(_unpacked(batch.column("x").to_pylist(), dimensions), model))
            total = total + w.T @ w
        if isinstance(total, np.ndarray):
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())], ["i", "j", "s"])

    entries = distinct.mapInArrow(run, "i int, j int, s double").groupBy("i", "j").agg((F.sum("s") / model.n).alias("c")).collect()
    varies = np.isfinite(_whitened(np.zeros((1, dimensions), np.int64), model)[0])
    return max((abs(r.c - (r.i == r.j)) for r in entries if varies[r.i] and varies[r.j]), default=0.0)


def _deviations(x: np.ndarray, model: Whitening) -> list[int | None]:
    """Exact sums of (n * x - sums)**2 over the dimensions; None where that exceeds a long."""
    centred, rest = _centred(x, model)
    most = model.n * (max(int(centred.max()), -int(centred.min())) + 1)
    if most**2 * x.shape[1] <= _LONG:
        return ((model.n * centred - np.array(rest, np.int64)) ** 2).sum(axis=1).tolist()
    sums = ((model.n * centred.astype(object) - np.array(rest, object)) ** 2).sum(axis=1)
    return [s if s <= _LONG else None for s in sums]


def whiten(embeddings: DataFrame, model: Whitening | None) -> DataFrame:
    """vec_id, component, deviation, whitened and explained: a row for each of ``embeddings`` (id, vector) and component.

    ``deviation`` is the vector's squared distance from the mean in units of
    1/n step, exact, and null where it exceeds a long. ``whitened`` is null for
    a component without variance. ``explained`` is the component's share of all
    variance. Vectors that take no part in the fit have no rows; repeated ones have theirs each.
    """
    keyed = embeddings.toDF("vec_id", "v")
    schema = f"vec_id {keyed.schema['vec_id'].dataType.simpleString()}, component int, deviation long, whitened double, explained double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = _steps(batch.column("v"))
            if not len(rows):
                continue
            w, many = _whitened(x, model), len(model.variances)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(rows, many))),
                    pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(rows))),
                    pa.array([v for v in _deviations(x, model) for _ in range(many)], pa.int64()),
                    pa.array(w.ravel(), from_pandas=True),
                    pa.array(np.tile(np.maximum(model.variances, 0) / model.total if model.total else np.full(many, np.nan), len(rows)), from_pandas=True),
                ],
                ["vec_id", "component", "deviation", "whitened", "explained"],
            )

    return keyed.where(F.lit(model is not None)).mapInArrow(run, schema)
