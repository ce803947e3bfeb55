"""Token ids of a corpus in compressed files that give back single documents.

A file is a row of independent zstandard frames, each with some whole documents
(ids as little-endian unsigned 32-bit integers), and a seek table at its end: a
skippable frame with the sizes and the checksum of every frame. Any zstandard
tool can unpack such a file. A reader of some documents fetches the table and
decompresses only the frames that hold them.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.packing import word_ids
from eventlens.llm.store import new_folder, stored

FRAME_BYTES = 1 << 20
BATCH_DOCUMENTS = 512
LEVEL = 1
# Magic numbers of a skippable frame and of a seek table, and the flag for checksums.
SKIPPABLE, SEEKABLE, WITH_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
FOOTER = struct.Struct("<IBI")

INDEX = "doc_id long, file string, frame long, begin long, n_tokens long, before long"


class FrameWriter:
    """Writes frames to ``out`` and, at the end, their seek table."""

    def __init__(self, out):
        self._out, self._open, self._entries = out, bytearray(), []
        self._compress = zstandard.ZstdCompressor(level=LEVEL, write_checksum=True).compress

    def add(self, data: bytes) -> tuple[int, int]:
        """Add ``data`` to the open frame; returns the frame's number and where in it the data begin."""
        if self._open and len(self._open) + len(data) > FRAME_BYTES:
            self._flush()
        at = len(self._entries), len(self._open)
        self._open += data
        return at

    def _flush(self) -> None:
        raw = bytes(self._open)
        frame = self._compress(raw)
        self._out.write(frame)
        self._entries.append((len(frame), len(raw), checksum(raw)))
        self._open.clear()

    def close(self) -> None:
        if self._open:
            self._flush()
        table = np.array(self._entries, "<u4").tobytes() + FOOTER.pack(len(self._entries), WITH_CHECKSUMS, SEEKABLE)
        self._out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class FrameReader:
    """Gives single frames of a file, found by its seek table."""

    def __init__(self, file):
        self._file, size = file, file.size()
        count, flags, magic = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE or flags != WITH_CHECKSUMS:
            raise ValueError("no seek table with checksums at the end of the file")
        table = file.read_at(12 * count, size - FOOTER.size - 12 * count)
        self._entries = np.frombuffer(table, "<u4").reshape(count, 3).astype(np.int64)
        self._starts = np.cumsum(self._entries[:, 0]) - self._entries[:, 0]

    def frame(self, number: int) -> bytes:
        stored_bytes, size, expected = self._entries[number].tolist()
        raw = zstandard.ZstdDecompressor().decompress(self._file.read_at(stored_bytes, int(self._starts[number])), max_output_size=size)
        if checksum(raw) != expected:
            raise ValueError(f"frame {number} is damaged")
        return raw


def checksum(raw: bytes) -> int:
    return xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF


def _write(folder: str, encode: Callable[[], Callable[[list], list[bytes]]], end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encode(), np.array([end_id], "<u4").tobytes()
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        task = TaskContext.get()
        # Names sort as the parts do. A repeated attempt writes a file of its own; the index names only that which counts.
        name, before = f"{task.partitionId():08d}-{task.taskAttemptId()}.zst", 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            writer = FrameWriter(out)
            for batch in batches:
                for at in range(0, batch.num_rows, BATCH_DOCUMENTS):
                    part, rows = batch.slice(at, BATCH_DOCUMENTS), []
                    for ids in ids_of(part.column(1).to_pylist()):
                        frame, begin = writer.add(ids + end)
                        n = len(ids) // 4 + 1
                        rows.append((frame, begin, n, before))
                        before += n
                    yield pa.record_batch([part.column(0), pa.array([name] * len(rows)), *map(pa.array, zip(*rows, strict=True))],
                                          ["doc_id", "file", "frame", "begin", "n_tokens", "before"])
            writer.close()

    return run


def write_tokens(docs: DataFrame, folder: str, encode: Callable[[], Callable[[list], list[bytes]]], end_id: int,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write every text's ids, each followed by ``end_id``, to files in the
    shared ``folder``, in ascending ``doc_id`` order over all files, and return
    the index.

    One index row per row of ``docs``: ``doc_id``, its ``file``, ``frame`` and
    the byte where it begins there, ``n_tokens``, and the tokens ``before`` it
    in the file. A null or empty text is the end token alone; rows without an
    id come first; rows that share an id follow each other by their texts'
    hash; an empty table gives no rows; other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.mapInArrow(_write(folder, encode, end_id), INDEX), "token-index")


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        opened = name = number = raw = None
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns[1:]]
            for at in range(0, batch.num_rows, BATCH_DOCUMENTS):
                ids = []
                for file, frame, begin, n in zip(*(c[at:at + BATCH_DOCUMENTS] for c in columns[:4]), strict=True):
                    if file != name:
                        opened, name, number = FrameReader(files.open_input_file(f"{root}/{file}")), file, None
                    if frame != number:
                        raw, number = opened.frame(frame), frame
                    ids.append(raw[begin:begin + 4 * n])
                part = batch.slice(at, BATCH_DOCUMENTS)
                yield pa.record_batch([part.column(0), part.column(5), part.column(4), pa.array(ids, pa.binary())],
                                      ["doc_id", "start", "n_tokens", "ids"])

    return run


def read_tokens(folder: str, index: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """The documents of the files in ``folder``, or only those with a
    ``doc_id`` in ``wanted``: ``doc_id``, ``start`` (tokens of all documents
    before it in the corpus), ``n_tokens`` (with the end token) and ``ids``.
    Unknown ids give no row."""
    # One row per file, so one task can add them up.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    carried = index.groupBy("file").agg(F.sum("n_tokens").alias("_n")) \
        .select("file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_carried"))
    if wanted is not None:
        index = index.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
    rows = index.join(F.broadcast(carried), "file") \
        .select("doc_id", "file", "frame", "begin", "n_tokens", (F.col("_carried") + F.col("before")).alias("start"))
    if wanted is not None:
        rows = rows.repartitionByRange("file", "frame").sortWithinPartitions("file", "frame", "begin")
    return rows.mapInArrow(_read(folder), "doc_id long, start long, n_tokens long, ids binary")


def store_document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents' token ids to files, read them back and return
    where each document lies in the corpus, with the checksum of its ids.
    ``vocabulary`` is a word-level tokenizer file."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_folder(spark, "tokens")
    index = write_tokens(docs, folder, word_ids(vocabulary), end_id)
    return read_tokens(folder, index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
