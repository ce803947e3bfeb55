"""Harmonic packing of token sequences.

With capacity C, class k holds the pieces longer than C/(k+1) and at most C/k:
k of them always fit one sequence, so a worker fills the sequences of a class
with k pieces each, one after the other, and needs to know no other worker. A
document's length is cut so that its pieces lie just under the upper bound of
their class; what remains is padding.

The classes that a worker leaves unfinished hold less than one sequence each.
These leftovers of a few workers meet in one task, which packs them best fit.
"""

from __future__ import annotations

import bisect
import os
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.store import stored
from eventlens.llm.tokens import tokenizer

CAPACITY = 4096
SLACK = 1 / 64
SMALL_SHARE = 64
WORKERS_PER_TASK = 16
BATCH_DOCUMENTS = 256

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"


def cut(total: int, capacity: int = CAPACITY, slack: float = SLACK) -> list[int]:
    """Lengths of the pieces of a document with ``total`` tokens, in order.

    Whole sequences come first. A rest that would waste over ``slack`` of its
    share C/k gives off a piece of exactly the next share C/(k+1), and the
    remainder is cut in the same way, unless it is under C/SMALL_SHARE.
    """
    pieces = [capacity] * (total // capacity)
    rest = total % capacity
    while rest:
        k = capacity // rest
        share = capacity // k
        if k >= SMALL_SHARE or share - rest <= slack * share:
            pieces.append(rest)
            break
        pieces.append(capacity // (k + 1))
        rest -= pieces[-1]
    return pieces


def _fill(encode: Callable[[], Callable[[list], list[bytes]]], end_id: int, capacity: int, slack: float):
    """A partition's pieces; those of unfinished sequences have no sequence."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encode(), np.array([end_id], "<u4").tobytes()
        context = TaskContext.get()
        worker = context.partitionId() if context else 0
        open_pieces: dict[int, list[tuple]] = defaultdict(list)
        next_id = worker << 36
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_DOCUMENTS):
                part, rows = batch.slice(at, BATCH_DOCUMENTS), []
                for doc, ids in zip(part.column(0).to_pylist(), ids_of(part.column(1).to_pylist()), strict=True):
                    ids, start = ids + end, 0
                    total = len(ids) // 4
                    for length in cut(total, capacity, slack):
                        k = capacity // length
                        group = open_pieces[k]
                        group.append((doc, start, length, total, ids[4 * start:4 * (start + length)]))
                        start += length
                        if len(group) == k:
                            rows += _placed(group, next_id)
                            next_id += 1
                            group.clear()
                yield _batch(rows)
        yield _batch([(*p, None, worker) for group in open_pieces.values() for p in group])

    return pack


def _placed(group: list[tuple], sequence: int) -> list[tuple]:
    rows, offset = [], 0
    for p in group:
        rows.append((*p, sequence, offset))
        offset += p[2]
    return rows


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    doc, start, length, total, ids, sequence, offset = zip(*rows, strict=True) if rows else ((),) * 7
    long = pa.int64()
    return pa.record_batch([pa.array(doc, long), pa.array(start, long), pa.array(length, long), pa.array(total, long),
                            pa.array(ids, pa.binary()), pa.array(sequence, long), pa.array(offset, long)],
                           ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"])


def best_fit(lengths: list[int], capacity: int) -> list[int]:
    """A bin number for each length: longest first, into the fullest bin that has room."""
    rooms: list[tuple[int, int]] = []
    bins = [0] * len(lengths)
    opened = 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect.bisect_left(rooms, (lengths[i], -1))
        room, bins[i] = rooms.pop(at) if at < len(rooms) else (capacity, opened)
        opened += bins[i] == opened
        bisect.insort(rooms, (room - lengths[i], bins[i]))
    return bins


def _finish(capacity: int):
    """Pack one group of workers' leftovers, under one sequence per class and worker."""

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        rows = list(zip(*(table.column(c).to_pylist() for c in ("doc_id", "start", "length", "doc_tokens", "ids")),
                        strict=True))
        groups: dict[int, list[tuple]] = defaultdict(list)
        for b, row in zip(best_fit([r[2] for r in rows], capacity), rows, strict=True):
            groups[b].append(row)
        base = (key[0].as_py() * WORKERS_PER_TASK << 36) + (1 << 35)
        return pa.Table.from_batches([_batch([r for b, group in groups.items() for r in _placed(group, base + b)])])

    return pack


def pack(docs: DataFrame, encode: Callable[[], Callable[[list], list[bytes]]], end_id: int, doc_id: str = "doc_id",
         text: str = "text", capacity: int = CAPACITY, slack: float = SLACK) -> DataFrame:
    """Pack every text's tokens, each followed by ``end_id``, into sequences
    of at most ``capacity`` tokens.

    ``encode`` runs once per task and returns a function from texts to ids
    (little-endian unsigned 32-bit). One row per piece: ``doc_id``, ``start``
    (tokens of the document before it), ``length``, ``doc_tokens``, ``ids``,
    ``sequence_id`` and ``offset`` in the sequence, gapless from 0. A null or
    empty text is the end token alone; repeated rows are packed each; an empty
    table gives no rows; other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    pieces = stored(rows.mapInArrow(_fill(encode, end_id, capacity, slack), PIECES), "pieces")
    group = (F.col("offset") / WORKERS_PER_TASK).cast("long").alias("workers")
    left = pieces.where("sequence_id is null").groupBy(group).applyInArrow(_finish(capacity), PIECES)
    return pieces.where("sequence_id is not null").unionByName(left)


def pack_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None, end_id: int = 2) -> DataFrame:
    """Training sequences of 4096 tokens from all documents, with the checksum
    of each piece's ids. ``vocabulary`` is a word-level tokenizer file."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return with_checksums(pack(docs, word_ids(vocabulary), end_id))


def word_ids(vocabulary: str | None = None) -> Callable[[], Callable[[list], list[bytes]]]:
    """An ``encode`` argument of ``pack``: ids by the tokenizer file
    ``vocabulary`` (default: word_bpe_49k.json in ``$TOKENIZER_DIR``)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return lambda: tokenizer(path).encode


def with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
