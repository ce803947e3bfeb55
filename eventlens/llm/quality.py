"""Text quality by a linear model on Naive Bayes features.

A text is the set of its byte 3-grams. Each 3-gram counts with the log ratio of
its frequencies in good and bad texts, and a support vector machine learns one
weight for each, by dual coordinate descent. A sigmoid, fitted on rows that the
machine did not see, turns its margin into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURE_BITS = 18
TRAINING_ROWS = 20_000
EPOCHS = 12
PENALTY = 1.0
LITTLE = 3.0
THRESHOLD = 0.7


class GramSets:
    """The distinct hashed 3-grams of a text's bytes, and whether pairs of one
    word twice occur in it (once, twice, four times ... at least)."""

    def __init__(self) -> None:
        self._seen = np.zeros(1 << FEATURE_BITS, bool)

    def of(self, text: str | None) -> np.ndarray:
        raw = np.frombuffer(b"  " + (text or "").encode() + b"  ", np.uint8).astype(np.uint32)
        grams = (raw[:-2] << np.uint32(16)) | (raw[1:-1] << np.uint32(8)) | raw[2:]
        self._seen[(grams * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)] = True
        words = (text or "").split()
        self._seen[:sum(map(eq, words, words[1:])).bit_length()] = True
        found = np.flatnonzero(self._seen)
        self._seen[found] = False
        return found.astype(np.int32)


def _scale(ratios: np.ndarray) -> float:
    """Brings a row to a length below 1, well below for one with little to tell."""
    return 1 / np.sqrt(ratios @ ratios + LITTLE)


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each feature's share among good and among bad rows, smoothed by one."""
    counts = np.ones((2, 1 << FEATURE_BITS))
    for found, label in zip(rows, good, strict=True):
        counts[int(label), found] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def hinge_weights(rows: list[np.ndarray], ratios: np.ndarray, good: np.ndarray, epochs: int = EPOCHS,
                  penalty: float = PENALTY) -> np.ndarray:
    """Weights (the last one is the bias) that minimise the hinge loss with an
    L2 penalty, by coordinate descent on one dual variable per row. Rows are
    scaled to a length of 1 at most."""
    weights = np.zeros(len(ratios) + 1)
    sign = np.where(good, 1.0, -1.0)
    dual = np.zeros(len(rows))
    scale = [_scale(ratios[r]) for r in rows]
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            found = rows[i]
            x = ratios[found] * scale[i]
            gradient = sign[i] * (weights[found] @ x + weights[-1]) - 1
            new = min(max(dual[i] - gradient / 2, 0.0), penalty)  # x and the bias have length 1 at most
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[found] += step * x
                weights[-1] += step
                dual[i] = new
    return weights


def margin(found: np.ndarray, ratios: np.ndarray, weights: np.ndarray) -> float:
    x = ratios[found]
    return float(weights[found] @ x * _scale(x) + weights[-1])


def sigmoid_fit(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the labels, by Newton's method."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    fit = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        fit -= np.clip(np.linalg.solve(hessian, x.T @ (p - target)), -5, 5)
    return float(fit[0]), float(fit[1])


def _train(table: pa.Table) -> pa.Table:
    """Fit the model on the sampled rows; every fifth row is kept for the sigmoid."""
    table = table.sort_by("doc_id")
    rows = [np.frombuffer(r, np.int32) for r in table.column("grams").to_pylist()]
    good = np.array(table.column("label").to_pylist(), bool)
    apart = np.arange(len(rows)) % 5 == 4
    kept = [r for r, a in zip(rows, apart, strict=True) if not a]
    ratios = log_count_ratios(kept, good[~apart])
    weights = hinge_weights(kept, ratios, good[~apart])
    margins = np.array([margin(r, ratios, weights) for r, a in zip(rows, apart, strict=True) if a])
    slope, offset = sigmoid_fit(margins, good[apart])
    return pa.table({"model": [np.concatenate([ratios, weights, [slope, offset]]).astype("<f8").tobytes()]})


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams = GramSets()
    for batch in batches:
        found = [grams.of(t).tobytes() for t in batch.column(2).to_pylist()]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.binary())], ["doc_id", "label", "grams"])


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> bytes:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    It learns from at most ``rows`` labelled rows, chosen by a hash of their
    id; so many fit one task, and the model has one size for any corpus. Rows
    with a null label are left out. A model without any labelled text, as from
    an empty table, gives every text the score 0.5.
    """
    chosen = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    model = sample.mapInArrow(_features, "doc_id long, label int, grams binary") \
        .groupBy().applyInArrow(_train, "model binary").first()
    return bytes(model[0]) if model else np.zeros(2 * (1 << FEATURE_BITS) + 3).tobytes()


def quality_scores(docs: DataFrame, model: bytes, columns: list[str] | None = None, text: str = "text") -> DataFrame:
    """The ``columns`` of ``docs`` (default: all) and ``score`` (0 to 1, higher
    is better) of every whole text.

    A null text scores as an empty one; repeated rows score alike; a column
    named ``score`` is replaced; an empty table stays empty.
    """
    kept = [c for c in columns or docs.columns if c != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.frombuffer(model, "<f8")
        size = 1 << FEATURE_BITS
        ratios, weights, (slope, offset) = numbers[:size], numbers[size:2 * size + 1], numbers[-2:]
        grams = GramSets()
        for batch in batches:
            margins = np.array([margin(grams.of(t), ratios, weights) for t in batch.column(text).to_pylist()], float)
            scores = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(scores)], [*kept, "score"])

    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("score", T.DoubleType())])
    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(score, schema)


def held_out(doc_id: Column) -> Column:
    """Rows that no model learns from: a quarter, by a checksum of the id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def documents_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> bytes:
    """A model from the labelled ones of ``docs`` outside the held-out quarter."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return train_quality(docs.select("doc_id", "text"), labels.where(~held_out(F.col("doc_id"))))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, by a model that did not see the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return quality_scores(docs, documents_model(spark, data_dir, docs), ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
