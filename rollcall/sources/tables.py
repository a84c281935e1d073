"""Typed table scans.

Tables are Parquet folders named after the table under one root path. Each is
read with its declared schema; before that the schema of every file is checked,
so that a missing column or a column of another type fails loudly instead of
reading as nulls or being silently widened.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.schemas import TABLES
from rollcall.sources import storage


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


# Files found right, as (declared schema, path, size, modification time).
_checked: set[tuple] = set()
_lock = threading.Lock()


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _plain(dt: T.DataType) -> T.DataType:
    """The data type with every nullability flag dropped, for comparison."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _plain(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_plain(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(_plain(dt.keyType), _plain(dt.valueType), True)
    return dt


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch when a declared column is missing or typed otherwise."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif _plain(have[f.name]) != _plain(f.dataType):
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def _layout(path: str) -> str:
    """The columns a file's footer lists; the path itself where Python cannot open it, so Spark looks alone."""
    uri = path.replace("file:/", "file:///", 1) if not path.startswith("file://") else path
    try:
        fs, name = pyarrow.fs.FileSystem.from_uri(uri)
        with fs.open_input_file(name) as f:
            return str(pq.ParquetFile(f).schema).partition("\n")[2]
    except (pa.ArrowException, OSError):
        return path


def _layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        yield pa.RecordBatch.from_pydict({"path": paths, "layout": [_layout(p) for p in paths]})


def check_files(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Raise SchemaMismatch when any Parquet file at path departs from ``schema``.

    Executors read the footers and Spark compares one file of each layout.
    A file is looked at again only when its size or modification time changes.
    """
    declared = schema.simpleString()
    with _lock:
        new = {(declared, *f) for f in storage.list_files(spark, path)} - _checked
    examples = [f[1] for f in new]
    if len(examples) > 1:
        footers = spark.createDataFrame([(e,) for e in examples], "path string").mapInArrow(
            _layouts, "path string, layout string"
        )
        examples = [r.example for r in footers.groupBy("layout").agg(F.min("path").alias("example")).collect()]
    for example in examples:
        check_schema(spark.read.parquet(example).schema, schema, example)
    with _lock:
        _checked.update(new)


def read_parquet_typed(
    spark: SparkSession, path: str, schema: T.StructType, validate: bool = True
) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking the schema of its files."""
    if validate:
        check_files(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read declared table ``name`` stored under ``root``."""
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}")
    return read_parquet_typed(spark, table_path(root, name), TABLES[name], validate)


def document_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Organisation documents stored as JSON lines, one university per line, read with the nested schema.

    Empty institute or department lists stay empty lists (a flattening then
    gives no rows for them); a line that does not fit the schema fails the
    read instead of turning into nulls.
    """
    return spark.read.schema(schema or TABLES["org_documents"]).option("mode", "FAILFAST").json(path)


def write_documents(documents: DataFrame, path: str) -> None:
    """Store nested documents as JSON lines in a new folder at path."""
    documents.write.mode("errorifexists").json(path)


class Tables:
    """Lazy access to the declared tables under one root: ``Tables(spark, root).students``.

    ``index`` optionally names a folder holding a stored text index of the
    materials (``postings`` and ``documents`` tables, as the index build
    writes them); term searches then read its postings.
    """

    def __init__(self, spark: SparkSession, root: str, index: str | None = None):
        self.spark = spark
        self.root = root
        self.index = index

    @property
    def text_index(self) -> tuple[DataFrame, DataFrame] | None:
        """(postings, documents) of the stored index, or None without one."""
        if self.index is None:
            return None
        folder = self.index.rstrip("/")
        return storage.read_current(self.spark, f"{folder}/postings"), storage.read_current(
            self.spark, f"{folder}/documents"
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
