"""Web archives with a two-level capture index.

Each page is one record, a gzip member of its own, in a WARC file per task. The
index has a line per record, sorted by the URL with its host reversed, in
compressed blocks. A directory holds the first key of each block. A lookup
searches the directory, then the block, and reads only the record's bytes.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.store import new_folder, stored

BLOCK_RECORDS = 3000
MOST_BLOCKS = 65_536
KEY_CHARS = 200
DATE = "2024-03-01T00:00:00Z"
COMPRESSION = 6
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PAGE = "urn:page:"


def url_key(url: str | None) -> str:
    """The URL without scheme and port, its host reversed, up to ``KEY_CHARS``
    characters: ``http://a.example.org/x`` is ``org,example,a)/x``. Captures
    with one key are told apart by their page."""
    rest = (url or "").split("://", 1)[-1]
    host, slash, path = rest.partition("/")
    name = host.rpartition("@")[2].partition(":")[0].lower()
    return (",".join(reversed(name.split("."))) + ")" + slash + path)[:KEY_CHARS]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """A WARC record as a gzip member. With ``refers_to`` it is a revisit of
    that page's record, without a payload."""
    revisit = refers_to is not None
    block = _HTTP + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{_PAGE}{page_id}>", "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"{_PAGE}{page_id}", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if revisit:
        fields |= {"WARC-Refers-To": f"<{_PAGE}{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", COMPRESSION, mtime=0)


def parse(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record."""
    raw = gzip.decompress(member)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def _write(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        task = TaskContext.get()
        # A repeated attempt writes a file of its own; the index names only that of the attempt that counts.
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        at = 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for page, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    member = record(page, url, (html or "").encode(), refers_to, date)
                    out.write(member)
                    rows.append((url_key(url), page, name, at, len(member)))
                    at += len(member)
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      ["key", "page_id", "file", "start", "length"])

    return run


def write_archives(pages: DataFrame, folder: str, date: str = DATE) -> DataFrame:
    """Write a record for each of ``pages`` (page_id, url, html) to WARC files
    in ``folder``, a shared one, and return their captures.

    Of equal payloads the page with the smallest id is a response and the
    others revisit it. A null html is an empty payload; a page without a URL is
    filed under its id.
    """
    body = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    digests = stored(pages.select("page_id", body.alias("digest")), "digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = digests.join(first, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct()
    rows = pages.select("page_id", "url", "html").join(revisits, "page_id", "left").select("page_id", "url", "html", "refers_to")
    return stored(rows.mapInArrow(_write(folder, date), "key string, page_id long, file string, start long, length long"), "captures")


def _blocks(records: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[tuple] = []

        def flush(upto: int) -> pa.RecordBatch:
            part = lines[:upto]
            del lines[:upto]
            return pa.record_batch([[part[0][0]], pa.array([part[0][1]], pa.int64()), [zlib.compress(json.dumps(part).encode())]],
                                   ["key", "page_id", "lines"])

        for batch in batches:
            lines += zip(*(c.to_pylist() for c in batch.columns), strict=True)
            while len(lines) >= records:
                yield flush(records)
        if lines:
            yield flush(records)

    return run


def build_index(captures: DataFrame) -> DataFrame:
    """The captures in sorted, compressed blocks: ``block`` (its number),
    ``key`` and ``page_id`` (of its first line) and ``lines``. Blocks grow with
    the archive so that there are about ``MOST_BLOCKS`` at most."""
    records = max(BLOCK_RECORDS, captures.count() // MOST_BLOCKS + 1)
    blocks = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id") \
        .mapInArrow(_blocks(records), "key string, page_id long, lines binary")
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()), "index")


def _find_blocks(directory: list[tuple]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = [(key, page) for key, page, _ in directory]
        for batch in batches:
            keys, pages = [url_key(u) for u in batch.column(1).to_pylist()], batch.column(0)
            at = [max(bisect.bisect_right(first, x) - 1, 0) for x in zip(keys, pages.to_pylist(), strict=True)]
            yield pa.record_batch([pa.array([directory[i][2] for i in at], pa.int64()), pa.array(keys, pa.string()), pages],
                                  ["block", "key", "page_id"])

    return run


_READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _read(folder: str, payloads: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(wanted: pa.Table, block: pa.Table) -> pa.Table:
        rows = []
        if block.num_rows:
            files, root = pyarrow.fs.FileSystem.from_uri(folder)
            lines = [tuple(x) for x in json.loads(zlib.decompress(block.column("lines")[0].as_py()))]
            hits = []
            for x in set(zip(wanted.column("key").to_pylist(), wanted.column("page_id").to_pylist(), strict=True)):
                at = bisect.bisect_left(lines, x)
                if at < len(lines) and lines[at][:2] == x:
                    hits.append(lines[at][1:])
            opened: dict = {}
            for page, name, start, length in sorted(hits, key=lambda h: h[1:]):
                if name not in opened:
                    opened = {name: files.open_input_file(f"{root}/{name}")}
                fields, payload = parse(opened[name].read_at(length, start))
                revisit = fields["WARC-Type"] == "revisit"
                rows.append((page, int(fields["X-Payload-Length"]) if revisit else len(payload),
                             fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest(payload),
                             fields["WARC-Type"], int(fields["WARC-Refers-To"][1 + len(_PAGE):-1]) if revisit else None,
                             payload if payloads else None))
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        names = [c.split()[0] for c in _READ.split(", ")]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return run


def read_captures(folder: str, index: DataFrame, wanted: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of ``wanted`` (page_id, url), once each, read from the
    archives in ``folder``; unknown ones give no row.

    Columns: ``page_id``, ``payload_bytes`` and ``payload_digest`` (of the full
    payload, also for a revisit), ``record_type``, ``refers_to`` and
    ``payload`` (null if not asked for, empty in a revisit).
    """
    # One short key per block, and no more blocks than MOST_BLOCKS and one per task.
    directory = sorted(tuple(r) for r in index.select("key", "page_id", "block").collect())
    if not directory:
        return index.sparkSession.createDataFrame([], _READ)
    found = wanted.select("page_id", "url").mapInArrow(_find_blocks(directory), "block long, key string, page_id long")
    return found.groupBy("block").cogroup(index.select("block", "lines").groupBy("block")).applyInArrow(_read(folder, payloads), _READ)


def archive_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages in ``folder`` (default: a new one in the shared
    checkpoint folder), look each one up in the index and read it back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    folder = folder or new_folder(spark, "archives")
    index = build_index(write_archives(pages, folder))
    return read_captures(folder, index, pages, payloads=False).drop("payload")
