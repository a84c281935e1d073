"""Intermediate tables of one run, and texts as bytes inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.sources.storage import _fs, job_folder


class RunTables:
    """Tables that one run writes under the cluster's shared checkpoint folder.

    A written table cuts the lineage: lost executors cost a re-read, not a
    recomputation. ``drop`` removes a table of this run once nothing reads it.
    """

    def __init__(self, label: str):
        self.label = label
        self._paths: dict[int, str] = {}

    def write(self, df: DataFrame, large_rows: bool = False) -> DataFrame:
        """``df`` stored and read back. ``large_rows``, of megabytes each, are written and read one at a time.

        Parquet otherwise holds at least a hundred rows before it looks at their size.
        """
        spark = df.sparkSession
        path = job_folder(spark, self.label)
        writer = df.write.option("parquet.block.row.count.limit", 1) if large_rows else df.write
        writer.parquet(path)
        out = spark.read.schema(df.schema).parquet(path)
        self._paths[id(out)] = path
        out._run_table = path  # keeps the id in use as long as the path is known
        return out

    def drop(self, table: DataFrame) -> None:
        path = self._paths.pop(id(table), None)
        if path:
            fs, p = _fs(table.sparkSession, path)
            fs.delete(p, True)


def bounded_sample(df: DataFrame, most: int, *keys: str) -> DataFrame:
    """At most ``most`` rows with different keys, chosen by the keys' hashes; the same ones on every run.

    All but a small surplus is filtered out before rows are gathered, whatever the size of ``df``.
    """
    share = 1.2 * most / max(df.count(), 1)
    draw = F.pmod(F.xxhash64(*keys), F.lit(1 << 40)) / float(1 << 40)
    some = df if share >= 1 else df.where(draw < share)
    return some.dropDuplicates(list(keys)).orderBy(F.xxhash64(*keys), *keys).limit(most)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The column's texts as UTF-8 bytes, nulls as None."""
    return pc.cast(column, pa.binary()).to_pylist()


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about most_bytes of text, so that memory does not follow the batch size."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(pc.cast(batch.column(column), pa.binary())), 0).to_numpy(False)
        start = taken = 0
        for row, length in enumerate(lengths):
            taken += int(length)
            if taken >= most_bytes:
                yield batch.slice(start, row + 1 - start)
                start, taken = row + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)
