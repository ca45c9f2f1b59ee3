"""Web archives (WARC 1.1): writing pages, indexing archives, reading chosen records.

Archives are large files of many small records.  Reading all of one to get at a
few records wastes most of the read, so the work goes index first:

1. ``index_archives`` passes once over the files and gives ``file, offset,
   length, url, payload_digest`` and ``record_type`` of every record.
2. The caller keeps the index rows that it wants, by any filter or join.
3. ``read_records`` sorts them by place, joins neighbouring byte ranges to
   fewer, larger reads, and returns the records.

``write_archives`` writes pages as such archives, each record a gzip member of
its own, so that any record can be read alone.  A page whose content another
page has too becomes a short ``revisit`` record that refers to the one copy
kept.  Files are opened through ``pyarrow.fs``, so a folder may be on a shared
disk, HDFS, S3 or another store that it knows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlab.llm.corpus import read, saved
from trafficlab.operators.joins import size_checked_broadcast
from trafficlab.session import work_path

RESPONSE, REVISIT = "response", "revisit"

# Ranges this close are read in one go, up to this many bytes at a time.
MAX_GAP = 64_000
MAX_READ = 8_000_000
# Records of the same stretch of a file are read by the same task.
STRETCH_BYTES = 64_000_000
# Files are passed over in steps of this size, and a record's fields are looked for in this much of its start.
STEP_BYTES = 1_000_000
HEAD_BYTES = 64_000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILES = "file string, records long"
_INDEX = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()),
                    ("payload_digest", pa.string()), ("record_type", pa.string())])
_RECORDS = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                      ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                      ("payload", pa.binary())])


def _opened(file: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(file)


def _digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


# --- writing ---------------------------------------------------------------------

def _record(page_id: int, url: str | None, html: str, refers_to: int | None, date: str) -> bytes:
    """A page as one uncompressed record: the whole response, or only its head when it refers to another page."""
    payload = html.encode()
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    fields = [f"WARC-Type: {RESPONSE if refers_to is None else REVISIT}", f"WARC-Record-ID: <urn:page:{page_id}>",
              f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{_digest(hashlib.sha1(payload).digest())}",
              "Content-Type: application/http; msgtype=response"]
    if url is not None:
        # Spaces, line breaks and anything beyond ASCII would break the header.
        fields.append("WARC-Target-URI: " + re.sub(r"[^!-~]+", lambda m: quote(m[0]), url))
    if refers_to is None:
        block += payload
    else:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    head = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""])
    return head.encode() + block + b"\r\n\r\n"


def _archive_writer(folder: str, date: str):
    """A function from pages to one archive file per task, named anew in every attempt."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, out, records = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for page in zip(*(batch.column(name) for name in ("page_id", "url", "html", "refers_to"))):
                if out is None:
                    store, path = _opened(file)
                    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    out = store.open_output_stream(path, compression=None)
                out.write(gzip.compress(_record(*(value.as_py() for value in page), date), 6, mtime=0))
                records += 1
        if out is not None:
            out.close()
            yield pa.record_batch({"file": [file], "records": pa.array([records], pa.int64())})

    return run


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``page_id, url, html`` as web archives under ``path``; returns ``file, records`` of the files written.

    Of the pages with the same content of at least ``min_revisit_bytes``, the
    one with the largest ``page_id`` is written whole and the others refer to
    it; content is the same when its SHA-1 is.  A null ``html`` is an empty
    page, a null ``url`` leaves the record without one, rows without a
    ``page_id`` are left out, and repeated rows are written each.

    The list of files is kept in ``path/files``.  Only the files named there
    count: a task that was lost half way may leave another one behind.
    """
    content = F.coalesce("html", F.lit(""))
    pages = (pages.where(F.col("page_id").isNotNull())
                  .select(F.col("page_id").cast("long").alias("page_id"), "url", content.alias("html"),
                          F.unhex(F.sha1(content.cast("binary"))).alias("sha1")))
    # One row per repeated content: copies are counted in the tasks before anything is shuffled.
    kept = saved(pages.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha1")
                      .agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("copies"))
                      .where("copies > 1").select("sha1", "kept"), "repeated-pages")
    refers_to = F.when(F.col("kept") != F.col("page_id"), F.col("kept")).alias("refers_to")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (pages.join(size_checked_broadcast(kept), "sha1", "left").select("page_id", "url", "html", refers_to)
          .mapInArrow(_archive_writer(f"{path}/archives", date), _FILES)
          .write.parquet(f"{path}/files"))
    return pages.sparkSession.read.schema(_FILES).parquet(f"{path}/files")


# --- reading ---------------------------------------------------------------------

def _fields(head: bytes) -> dict[str, str]:
    """The named fields of a WARC or HTTP header, names in lower case."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, found, value in (line.partition(":") for line in lines)
            if found}


def _record_starts(stream: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """``offset, length`` and the first bytes of every record of an archive, compressed or not."""
    offset, data = 0, stream.read(STEP_BYTES)
    while data:
        if data[:2] == b"\x1f\x8b":
            member, head, length = zlib.decompressobj(31), b"", 0
            while not member.eof:
                data = data or stream.read(STEP_BYTES)
                out = member.decompress(data, HEAD_BYTES)
                if not (data or out or member.eof):
                    raise ValueError(f"the archive ends within the record at {offset}")
                head += out[:HEAD_BYTES - len(head)]
                rest = member.unused_data if member.eof else member.unconsumed_tail
                length, data = length + len(data) - len(rest), rest
        else:
            while b"\r\n\r\n" not in data and (more := stream.read(STEP_BYTES)):
                data += more
            head = data[:data.index(b"\r\n\r\n") + 4]
            length = len(head) + int(_fields(head)["content-length"]) + 4
            if length > len(data):
                stream.seek(offset + length)
            data = data[length:]
        yield offset, length, head
        offset += length
        data = data or stream.read(STEP_BYTES)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.column("file").to_pylist():
            rows = []
            store, path = _opened(file)
            with store.open_input_file(path) as stream:
                for offset, length, head in _record_starts(stream):
                    fields = _fields(head.partition(b"\r\n\r\n")[0])
                    rows.append({"file": file, "offset": offset, "length": length,
                                 "url": fields.get("warc-target-uri"), "record_type": fields.get("warc-type"),
                                 "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2] or None})
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, _INDEX)
                        rows = []
            yield pa.RecordBatch.from_pylist(rows, _INDEX)


def index_archives(files: DataFrame) -> DataFrame:
    """``file, offset, length, url, payload_digest, record_type`` of every record in the archives named by ``file``.

    Archives may be plain or hold one gzip member per record.  A task reads one
    file at a time from start to end and keeps only the records' headers.
    """
    tasks = max(1, min(files.count(), 10_000))
    return files.select("file").repartition(tasks).mapInArrow(
        _indexed, "file string, offset long, length long, url string, payload_digest string, record_type string")


def joined_ranges(places: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Sorted ``file, offset, length`` as fewer reads: ``file, start, end`` and the places in each."""
    run: list[tuple[int, int]] = []
    current, start, end = None, 0, 0
    for file, offset, length in places:
        if run and (file != current or offset > end + MAX_GAP or offset + length > start + MAX_READ):
            yield current, start, end, run
            run = []
        if not run:
            current, start, end = file, offset, offset
        run.append((offset, length))
        end = max(end, offset + length)
    if run:
        yield current, start, end, run


def _parsed(record: bytes, with_payload: bool) -> dict:
    """A record's fields and payload; the digest is that of the payload itself if the record has one."""
    if record[:2] == b"\x1f\x8b":
        record = gzip.decompress(record)
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    payload = block[:int(fields.get("content-length", 0))]
    kind, size = fields.get("warc-type"), None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = _fields(http).get("content-length")
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
    if kind != REVISIT:
        digest, size = _digest(hashlib.sha1(payload).digest()), len(payload)
    return {"record_id": fields.get("warc-record-id", "").strip("<>"), "url": fields.get("warc-target-uri"),
            "record_type": kind, "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": digest or None, "payload_bytes": None if size is None else int(size),
            "payload": payload if with_payload and kind != REVISIT else None}


def _range_reader(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = list(zip(*(batch.column(name).to_pylist() for name in ("file", "offset", "length"))))
            for file, start, end, records in joined_ranges(places):
                store, path = _opened(file)
                with store.open_input_file(path) as source:
                    data = memoryview(source.read_at(end - start, start))
                yield pa.RecordBatch.from_pylist(
                    [_parsed(bytes(data[a - start:a - start + size]), with_payload) for a, size in records], _RECORDS)

    return run


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records at the ``file, offset, length`` of ``index``, each row's once.

    Returns ``record_id, url, record_type, refers_to, payload_digest,
    payload_bytes, payload``.  The digest (base-32 SHA-1) and size are computed
    from the payload that was read; a revisit holds no payload, and gives those
    of the content it stands for.  Without ``with_payload`` that column is null,
    which saves passing the contents on.
    """
    stretch = F.floor(F.col("offset") / STRETCH_BYTES)
    # With its number given, the partitions stay as they are: the places are few bytes, what they name is not.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (index.select("file", "offset", "length").repartition(tasks, "file", stretch)
                 .sortWithinPartitions("file", "offset")
                 .mapInArrow(_range_reader(with_payload),
                             "record_id string, url string, record_type string, refers_to string, "
                             "payload_digest string, payload_bytes long, payload binary"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and report each page as read back from them."""
    files = write_archives(read(spark, data_dir, "pages"), work_path(spark, "archives"))
    records = read_records(index_archives(files), with_payload=False)
    page = lambda name: F.substring_index(name, ":", -1).cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))
