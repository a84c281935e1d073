"""WARC archives of web pages with an index of byte ranges, and reads through that index.

Every page is one record. Pages with the same payload share it: the first is a
response, the others are revisits that refer to it and keep only their HTTP
headers, so their payload's size and digest stay known. Each task writes its
pages into archives of its own, compressed record by record, and notes where
every record lies. A reader takes the index rows it wants, sorts them by place
and joins neighbouring ranges into one read, so a few records cost a few short
reads and all records one pass.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.tables import RunTables, slices, utf8
from rollcall.sources.storage import _fs, job_folder

ARCHIVE_BYTES = 256 << 20  # an archive ends with the record that reaches this size
COMPRESSION = 3
GZIP = 31  # zlib's window size for gzip members
LEAST_SHARED = 100  # smaller payloads are stored every time
CRLF = "\r\n"
LONGEST_READ = 8 << 20
WIDEST_GAP = 64 << 10


def _record_id(page: Column, url: Column) -> Column:
    h = F.md5(F.concat_ws(" ", page.cast("string"), url))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _records(pages: DataFrame, date: str) -> DataFrame:
    """Pages with record_type, refers_to, head (all of the record before the payload) and body."""
    known = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    )
    known = known.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256)).withColumn("size", F.octet_length("html").cast("long"))
    # Stored first, so that a short list is known to be short and the pages need not move to meet it.
    shared = RunTables("warc").write(
        known.where((F.col("size") >= LEAST_SHARED) & F.col("page_id").isNotNull())
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.min_by("url", "page_id").alias("first_url"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    revisit = F.coalesce(F.col("page_id") > F.col("first"), F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.col("size"), F.lit(CRLF * 2))
    body = F.when(revisit, "").otherwise(F.col("html"))
    kind = F.when(revisit, "revisit").otherwise("response")
    head = F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "), kind,
        F.lit(f"{CRLF}WARC-Record-ID: "), _record_id(F.col("page_id"), F.col("url")),
        F.lit(f"{CRLF}WARC-Date: {date}{CRLF}WARC-Target-URI: "), F.col("url"),
        F.lit(f"{CRLF}WARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit(f"{CRLF}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{CRLF}WARC-Refers-To: "),
            _record_id(F.col("first"), F.col("first_url")),
        )).otherwise(""),
        F.lit(f"{CRLF}Content-Type: application/http; msgtype=response{CRLF}Content-Length: "),
        F.octet_length(http) + F.octet_length(body),
        F.lit(CRLF * 2), http,
    )
    return known.join(shared, "digest", "left").select(
        "page_id", "url", "digest", kind.alias("record_type"), F.when(revisit, F.col("first")).alias("refers_to"), head.alias("head"), body.alias("body")
    )


def _opened(path: str):
    """The file system of a path as Hadoop writes it, and the path there."""
    from pyarrow import fs

    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(path if rest.startswith("//") else f"{scheme}://{rest}")


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as compressed WARC files and return their index.

    One index row per record: page_id, url, digest, record_type, refers_to,
    file, offset, length. Null texts and addresses count as empty. A page
    without an id is always stored whole, as are equal rows of the page that
    others refer to. A task that is run again writes new archives; the index
    names only those of the runs that counted.
    """
    spark = pages.sparkSession
    fs, path = _fs(spark, f"{job_folder(spark, 'warc')}/archives")
    fs.mkdirs(path)
    folder = str(fs.makeQualified(path).toString())
    id_type = pages.schema["page_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, file = None, ""
        try:
            for batch in slices(batches, "body"):
                places = []
                for head, body in zip(utf8(batch.column("head")), utf8(batch.column("body"))):
                    if out is None:
                        file = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                        system, name = _opened(file)
                        out = system.open_output_stream(name, compression=None)
                    member = zlib.compressobj(COMPRESSION, wbits=GZIP)
                    record = member.compress(head + body + 2 * CRLF.encode()) + member.flush()
                    places.append((file, out.tell(), len(record)))
                    out.write(record)
                    if out.tell() >= archive_bytes:
                        out.close()
                        out = None
                files, offsets, lengths = zip(*places) if places else ((), (), ())
                kept = [batch.column(c) for c in ("page_id", "url", "digest", "record_type", "refers_to")]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(files, pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                    ["page_id", "url", "digest", "record_type", "refers_to", "file", "offset", "length"],
                )
        finally:
            if out is not None:
                out.close()

    schema = f"page_id {id_type}, url string, digest string, record_type string, refers_to {id_type}, file string, offset long, length long"
    return RunTables("warc").write(_records(pages, date).mapInArrow(run, schema))


def _ranges(rows: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Runs of rows (file, offset, length) that one read covers, as first and last row + 1."""
    start = 0
    for i in range(1, len(rows) + 1):
        if i == len(rows) or rows[i][0] != rows[start][0] or rows[i][1] - sum(rows[i - 1][1:]) > WIDEST_GAP or sum(rows[i][1:]) - rows[start][1] > LONGEST_READ:
            yield start, i
            start = i


def _parsed(member: bytes) -> tuple[str, int, str]:
    """Type, payload size and payload digest of one record; a stored payload is measured, a shared one looked up in the headers."""
    head, _, block = zlib.decompress(member, GZIP).removesuffix(2 * CRLF.encode()).partition(b"\r\n\r\n")
    http, _, payload = block.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    kind = fields[b"WARC-Type"].decode()
    if int(fields[b"Content-Length"]) != len(block):
        raise ValueError("a record does not have the length that it names")
    stated = fields[b"WARC-Payload-Digest"].decode().removeprefix("sha256:")
    if kind == "revisit":
        return kind, int(dict(line.split(b": ", 1) for line in http.split(b"\r\n")[1:])[b"Content-Length"]), stated
    digest = hashlib.sha256(payload).hexdigest()
    if digest != stated:
        raise ValueError("a payload does not match its digest")
    return kind, len(payload), digest


def read_archives(index: DataFrame) -> DataFrame:
    """Read the records of ``index`` (any selection of its rows) from their archives.

    Returns page_id, url, refers_to, record_type, payload_bytes and
    payload_digest. Raises when a record is damaged.
    """
    id_type = index.schema["page_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            found = []
            for first, last in _ranges(rows):
                file, start, _ = rows[first]
                system, path = _opened(file)
                with system.open_input_file(path) as f:
                    data = f.read_at(sum(rows[last - 1][1:]) - start, start)
                found += [_parsed(data[o - start : o - start + n]) for _, o, n in rows[first:last]]
            kinds, sizes, digests = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), batch.column("refers_to"), pa.array(kinds, pa.string()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                ["page_id", "url", "refers_to", "record_type", "payload_bytes", "payload_digest"],
            )

    wanted = index.select("page_id", "url", "refers_to", "file", "offset", "length")
    stretch = F.floor(F.col("offset") / LONGEST_READ)
    return (
        wanted.repartition("file", stretch).sortWithinPartitions("file", "offset")
        .mapInArrow(run, f"page_id {id_type}, url string, refers_to {id_type}, record_type string, payload_bytes long, payload_digest string")
    )
