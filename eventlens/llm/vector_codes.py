"""Short codes for vectors: the nearest codebook entry of each part.

Components are integers, so one dimension has few distinct values. For each
dimension a task tabulates the squared differences of its distinct values to all
codebook entries. The distances of a part are then sums of table rows, looked up
by each component's place among the distinct values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.store import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Scaled components stop here, so that squared distances fit 64 bits.
LARGEST = 1 << 26


def usable(vector: Column) -> Column:
    """Whether a vector exists and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))  # NaN is above infinity
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def integers(vector: Column, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down, within ``LARGEST`` of 0."""
    bound = lambda x: F.greatest(F.least(F.floor(x), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    return F.transform(vector, lambda x: bound(x.cast("double") * scale))


def _distances(vectors: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of one part of ``vectors`` to all entries of its ``book``."""
    total = np.zeros((len(vectors), len(book)), np.int64)
    for d in range(book.shape[1]):
        values, at = np.unique(vectors[:, d], return_inverse=True)
        total += ((values[:, None] - book[:, d]) ** 2)[at]
    return total


def assign(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest entry per part (ties to the lower one), and the distances summed over the parts."""
    codes, errors = np.empty((len(vectors), len(books)), np.int64), np.zeros(len(vectors), np.int64)
    for p, (part, book) in enumerate(zip(np.split(vectors, len(books), axis=1), books, strict=True)):
        distances = _distances(part, book)
        codes[:, p] = distances.argmin(axis=1)
        errors += distances.min(axis=1)
    return codes, errors


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.int64)


def _sums(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count and component sums of the parts nearest to each entry, once per task."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0))
            codes, _ = assign(vectors, books)
            rows = np.ones((len(vectors), parts, width + 1), np.int64)
            rows[:, :, 1:] = vectors.reshape(len(vectors), parts, width)
            np.add.at(sums, codes + np.arange(parts) * entries, rows)
        at = np.flatnonzero(np.repeat(sums[:, 0], width + 1))
        yield pa.record_batch([pa.array(at), pa.array(sums.ravel()[at])], ["place", "total"])

    return run


def train_books(vectors: DataFrame, first: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) after ``rounds`` of moving each entry
    to the mean, rounded down, of the parts nearest to it. ``vectors`` has the
    column ``vector``; ``first`` holds the starting codebooks."""
    books = first
    for _ in range(rounds):
        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        totals = vectors.select("vector").mapInArrow(_sums(books), "place long, total long").groupBy("place").agg(F.sum("total"))
        for place, total in totals.collect():  # as many as the codebooks have numbers
            sums.flat[place] = total
        counts = sums[:, :, :1]
        books = np.where(counts > 0, sums[:, :, 1:] // np.maximum(counts, 1), books)
    return books


def _encode(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = assign(_matrix(batch.column(2)), books)
            text = [row.hex() for row in map(bytes, codes.astype(np.uint8))]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(text, pa.string()), pa.array(errors)],
                                  ["vec_id", "label", "code", "error"])

    return run


def compress(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks that they refer to.

    One row per vector: ``vec_id``, ``label``, ``code`` (two hexadecimal digits
    per part, so ``entries`` is 256 at most) and ``error`` (the squared distance
    to what the code stands for). The codebooks start from the vectors with the
    smallest ids; of rows that share an id, the smaller vector comes first.

    Vectors that are null, or hold null or non-finite components, give no row.
    Nor do those of another length than most have, or of one that doesn't
    divide into ``parts``. Repeated rows each give one; null ids come first; an
    empty table gives no rows; other columns are not read.
    """
    if entries > 256:
        raise ValueError("a code has two hexadecimal digits per part")
    rows = table.where(usable(F.col(vector))).select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"),
                                                      integers(F.col(vector)).alias("vector"))
    rows = stored(rows.where((F.size("vector") > 0) & (F.size("vector") % parts == 0)), "vectors")
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    books = np.zeros((parts, 0, 0), np.int64)
    if length:
        rows = rows.where(F.size("vector") == length["n"])
        first = np.array([r.vector for r in rows.orderBy("vec_id", "vector").limit(entries).select("vector").collect()], np.int64)
        books = train_books(rows, first.reshape(len(first), parts, -1).transpose(1, 0, 2), rounds)
    codes = rows.select("vec_id", "label", "vector").mapInArrow(
        _encode(books), f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, "
                        f"label {rows.schema['label'].dataType.simpleString()}, code string, error long")
    return codes, books


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings with their errors, each also summed over its
    label (null where the sum passes 64 bits), and a digest of the codebooks."""
    codes, books = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    codes = stored(codes, "codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label")), "left") \
        .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
