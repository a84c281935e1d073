"""Stored tables on a shared file system: folders for job outputs, atomic replace, append.

A stored table is a folder of immutable data folders ``_data-<id>`` and a
``_commits`` folder with one small marker file per version, listing the data
folders, or single files of them, that make up that version. Readers take the highest committed
version, so a reader during a replace sees the old or the new contents, never
a mix. Writers never delete: superseded data folders stay until an operator
removes them.

A commit relies on a rename that fails when its target exists. HDFS and local
or network disks promise that; plain object stores such as S3 do not, so there
only one writer at a time may commit to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.session import checkpoint_dir

# Bytes of stored input for each task after a shuffle: a mark takes about 11 bytes in Parquet and 50 times as much while it is grouped.
TASK_BYTES = 4 << 20
SHUFFLED_BYTES = 8 << 20  # most bytes, compressed, for which small shuffle partitions are put together
READ_BYTES = 32 << 20  # most bytes of files for a reading task, which sorts its rows in memory when it deals them out to many tasks
_TASKS, _TOGETHER = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_READ = "spark.sql.files.maxPartitionBytes"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, size, modification time) of the visible files in the folder at path, or of the file itself."""
    fs, p = _fs(spark, path)
    found = [(str(f.getPath().toString()), int(f.getLen()), int(f.getModificationTime())) for f in fs.listStatus(p)]
    return [f for f in found if not f[0].rpartition("/")[2].startswith(("_", "."))]


def shuffle_tasks(df: DataFrame) -> int:
    """Tasks for a shuffle of ``df``: one for each ``TASK_BYTES`` of the files it reads, and no fewer than the session's number."""
    files: dict[str, set[str]] = {}
    for folder, _, name in (unquote(f).rpartition("/") for f in df.inputFiles()):
        files.setdefault(folder, set()).add(name)
    sizes = (size for folder, names in files.items() for path, size, _ in list_files(df.sparkSession, folder) if path.rpartition("/")[2] in names)
    return max(int(df.sparkSession.conf.get(_TASKS)), sum(sizes) // TASK_BYTES)


@contextmanager
def sized_shuffles(df: DataFrame) -> Iterator[None]:
    """While ``df`` is computed in this block, its shuffles have ``shuffle_tasks`` tasks, so that a task's memory doesn't follow the size of the tables.

    A session with many shuffle partitions has most of them put together again, so the size up to which that happens is set for it too.
    Tasks that read files take ``READ_BYTES`` of them at most, or less where the session says so.
    """
    conf, tasks = df.sparkSession.conf, shuffle_tasks(df)
    before = {name: conf.get(name) for name in (_TASKS, _TOGETHER, _READ)}
    conf.set(_TASKS, tasks)
    conf.set(_TOGETHER, SHUFFLED_BYTES)
    conf.set(_READ, min(READ_BYTES, df.sparkSession._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before[_READ])))
    try:
        yield
    finally:
        for name, value in before.items():
            conf.set(name, value)


def _write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically: write a hidden temporary name, then rename."""
    fs, p = _fs(spark, path)
    jvm = spark._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise FileExistsError(path)


def job_folder(spark: SparkSession, label: str) -> str:
    """A new folder name for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/rollcall/{label}-{uuid.uuid4().hex[:12]}"


def _read_marker(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file at path in one step; fails if it already exists."""
    _write_marker(spark, path, text)


def read_small_file(spark: SparkSession, path: str) -> str:
    return _read_marker(spark, path)


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    return [int(n) for n in list_names(spark, f"{path}/_commits") if n.isdigit()]


def current_version(spark: SparkSession, path: str) -> int:
    v = committed_versions(spark, path)
    return max(v) if v else 0


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """Data folders of the committed version (empty when nothing is committed)."""
    v = current_version(spark, path)
    if v == 0:
        return []
    text = _read_marker(spark, f"{path}/_commits/{v:06d}")
    return [f"{path}/{name}" for name in text.splitlines() if name]


def _commit(spark: SparkSession, path: str, folders: list[str]) -> int:
    version = current_version(spark, path) + 1
    names = [f[f.rindex("_data-"):] for f in folders]
    _write_marker(spark, f"{path}/_commits/{version:06d}", "\n".join(names))
    return version


def _write_folder(df: DataFrame, path: str, **options) -> str:
    folder = f"{path}/_data-{uuid.uuid4().hex}"
    with sized_shuffles(df):
        df.write.mode("errorifexists").options(**options).parquet(folder)
    return folder


def replace_table(df: DataFrame, path: str, **options) -> int:
    """Write df as the whole new contents of the table at path; returns the version.

    The data lands in a new folder first; the commit marker that makes it
    current is created last, in one step. ``options`` are the Parquet writer's.
    """
    return _commit(df.sparkSession, path, [_write_folder(df, path, **options)])


def append_table(df: DataFrame, path: str) -> int:
    """Append df to the table at path: the new version is the old folders plus one more.

    Nothing already stored is rewritten, so an append costs the size of the batch.
    """
    spark = df.sparkSession
    return _commit(spark, path, current_folders(spark, path) + [_write_folder(df, path)])


def _data_files(spark: SparkSession, path: str) -> list[str]:
    """The data files of the committed version."""
    files = []
    for part in current_folders(spark, path):
        if part.endswith(".parquet"):
            files.append(part)
        else:
            files += [f"{part}/{n}" for n in list_names(spark, part) if n.endswith(".parquet")]
    return files


def insert_rows(path: str, rows: DataFrame) -> int:
    """Append rows to the table at path, or leave its version as it is when there are none."""
    spark = rows.sparkSession
    folder = _write_folder(rows, path)
    if spark.read.schema(rows.schema).parquet(folder).isEmpty():
        return current_version(spark, path)
    return _commit(spark, path, current_folders(spark, path) + [folder])


def upsert_rows(path: str, rows: DataFrame, keys: list[str], all_differ: bool = False) -> int:
    """Put rows, unique by keys, in place of the stored rows with these keys; returns the version.

    Rows already stored as they are change nothing; with ``all_differ`` there
    are none, and the stored rows are not read to look for them. Only data files
    holding a key that changes are written anew; the new version lists all
    others as they are.
    """
    spark = rows.sparkSession
    stored = read_current(spark, path)
    if not all_differ:
        known = stored.select(*[F.col(c).alias(f"_{c}") for c in rows.columns])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in rows.columns if c not in keys]
        at_key = [F.col(k) == F.col(f"_{k}") for k in keys]
        rows = rows.join(known, [*at_key, *same], "left_anti")
    fresh = _write_folder(rows, path)
    changed = spark.read.schema(rows.schema).parquet(fresh)
    if changed.isEmpty():
        return current_version(spark, path)
    return _commit(spark, path, [*_parts_without(spark, path, stored, changed.select(*keys)), fresh])


def _parts_without(spark: SparkSession, path: str, stored: DataFrame, gone: DataFrame, **options) -> list[str]:
    """The stored table's parts without the keys in ``gone``; only data files that hold one are written anew."""
    keys = gone.columns
    holding = stored.select(*keys, F.col("_metadata.file_path").alias("file")).join(gone, keys, "left_semi").select("file").distinct()
    with sized_shuffles(holding):
        touched = {"/".join(r.file.split("/")[-2:]) for r in holding.collect()}
    files = {f[f.rindex("_data-"):]: f for f in _data_files(spark, path)}
    parts = [f for name, f in files.items() if name not in touched]
    if touched:
        old = spark.read.schema(stored.schema).parquet(*[files[name] for name in sorted(touched)])
        parts.append(_write_folder(old.join(gone, keys, "left_anti").select(old.columns), path, **options))
    return parts


def replace_keys(path: str, gone: DataFrame, rows: DataFrame, **options) -> int:
    """Take out all stored rows with a key in ``gone`` (key columns only) and add ``rows``, in one new version; ``options`` as in replace_table."""
    spark = rows.sparkSession
    fresh = _write_folder(rows, path, **options)
    return _commit(spark, path, [*_parts_without(spark, path, read_current(spark, path), gone, **options), fresh])


def remove_keys(path: str, gone: DataFrame) -> int:
    """Take out all stored rows with a key in ``gone`` (key columns only); without any, the version stays as it is."""
    spark = gone.sparkSession
    parts = _parts_without(spark, path, read_current(spark, path), gone)
    if set(parts) == set(_data_files(spark, path)):
        return current_version(spark, path)
    return _commit(spark, path, parts)


def superseded_files(spark: SparkSession, path: str) -> list[str]:
    """The data files under path that are no part of its committed version, from earlier versions or stopped writes."""
    fs, p = _fs(spark, path)
    current, found = {f[f.rindex("_data-"):] for f in _data_files(spark, path)}, []
    files = fs.listFiles(p, True)
    while files.hasNext():
        file = str(files.next().getPath().toString())
        if file.endswith(".parquet") and file[file.index("/_data-") + 1:] not in current:
            found.append(file)
    return found


def _digest(df: DataFrame) -> tuple:
    """Row count and sums of two hashes of the rows: equal for equal contents in any order."""
    sums = [F.sum(F.xxhash64(F.lit(seed), *df.columns).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(df.agg(F.count("*"), *sums).first())


def replace_if_changed(df: DataFrame, path: str) -> int:
    """As replace_table, but equal contents keep the committed version."""
    spark = df.sparkSession
    folder = _write_folder(df, path)
    if current_version(spark, path):
        stored = read_current(spark, path)
        if stored.schema.simpleString() == df.schema.simpleString() and _digest(stored) == _digest(spark.read.schema(df.schema).parquet(folder)):
            fs, p = _fs(spark, folder)
            fs.delete(p, True)  # written just above and part of no version
            return current_version(spark, path)
    return _commit(spark, path, [folder])


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read the committed version of a table written by replace_table or append_table."""
    folders = current_folders(spark, path)
    if not folders:
        raise FileNotFoundError(f"no committed version at {path}")
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(*folders)
