"""Near duplicates by bottom-k sketches of one hash function.

A document's shingles are hashed once; its k smallest hashes are its sketch. An
inverted list holds the documents that keep one value. Pairs that meet in a
list are estimated on the sketch of their union and then compared on their full
shingle sets.

Pairs of a list are compared on signatures first: one bit for each of 2048
classes of hashes, set if the document has an odd number of them. Two
signatures differ in no more bits than the sets do in shingles, so most pairs
that only share a passage never leave the join.

Three things keep the lists short without losing a pair. Identical sets are one
entry. A sketch enters only the lists of its rarest values: similar documents
share so many values that they meet in one of those. And the place of a value
in that order bounds what the two can share in all. In each list the documents
are first compared with one of them, its hub; only lists that then still hold
several components give their other pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import components
from eventlens.llm.shingles import Shingler
from eventlens.llm.store import stored

SIMILARITY = 75  # percent of the union that must be shared
SKETCH = 256
# Of two similar documents' union sketch, at least this share is common: 0.75 less 4.5 standard deviations.
SKETCH_SHARED = 0.63
FREQUENCY_BUCKETS = 1 << 21
SIGNATURE_WORDS = 32  # of 64 bits
SIGNATURE_BITS = SIGNATURE_WORDS * 64
ROWS_PER_BATCH = 2048


def _signatures(sets: list[np.ndarray]) -> pa.Array:
    """For each sorted set, which classes of hashes it has an odd number of.

    Of a set with more values than bits, only the hashes below 2^(64 - level)
    count; the level is the smallest that is expected to leave no more than that.
    """
    bits = np.zeros((len(sets), SIGNATURE_BITS), np.uint8)
    levels = [max(0, (len(s) - 1) // SIGNATURE_BITS).bit_length() for s in sets]
    for row, values, level in zip(bits, sets, levels, strict=True):
        if level:
            values = values[:np.searchsorted(values, np.uint64(1 << (64 - level)))]
        row[:] = np.bincount((values % np.uint64(SIGNATURE_BITS)).astype(np.int64), minlength=SIGNATURE_BITS) & 1
    words = np.packbits(bits, axis=1).view(np.int64)
    return pa.StructArray.from_arrays([pa.array(levels, pa.int32()), *(pa.array(w.copy()) for w in words.T)],
                                      ["level", *(f"w{i}" for i in range(SIGNATURE_WORDS))])


def _sets(keep: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's smallest ``keep`` shingle hashes (None: all of them)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(at, ROWS_PER_BATCH)
                sets = [shingler.shingles(t) for t in part.column(1).to_pylist()]
                yield pa.record_batch(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                     pa.array([s[:keep].tobytes() for s in sets], pa.binary()), _signatures(sets)],
                    ["doc_id", "n", "same", "hashes", "signature"])

    return run


_SETS = "doc_id long, n long, same binary, hashes binary, signature struct<level: int, " \
    + ", ".join(f"w{i}: long" for i in range(SIGNATURE_WORDS)) + ">"


def _bucket(values: np.ndarray) -> np.ndarray:
    return (values % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(FREQUENCY_BUCKETS, np.int64)
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
        counts += np.bincount(_bucket(values), minlength=FREQUENCY_BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used, pa.int32()), pa.array(counts[used], pa.int32())], ["bucket", "count"])


def _list_entries(frequency: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The lists that a sketch enters, with the value's place among the sketch's values from rare to frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, values, places = [], [], [np.array([], np.uint64)], [np.array([], np.int64)]
            for doc, n, raw in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                sketch = np.frombuffer(raw, np.uint64)
                # No partner of a smaller set is too large for its sketch, so its needs are exact.
                need = -(-SIMILARITY * n // 100) if n * 100 <= SIMILARITY * SKETCH else int(SKETCH_SHARED * len(sketch))
                rare = sketch[np.lexsort((sketch, frequency[_bucket(sketch)]))[:len(sketch) - need + 1]]
                values.append(rare)
                places.append(np.arange(len(rare)))
                ids.append(np.full(len(rare), doc))
                sizes.append(np.full(len(rare), n))
            flat = lambda parts: np.concatenate([np.array([], np.int64), *parts])
            yield pa.record_batch([pa.array(np.concatenate(values).view(np.int64)), pa.array(flat(ids)),
                                   pa.array(flat(sizes)), pa.array(np.concatenate(places))], ["value", "doc_id", "n", "place"])

    return run


def _may_be_similar(n: Column, place: Column, other_n: Column, other_place: Column) -> Column:
    """Whether two sets can share enough, given their sizes and where they meet."""
    sizes = F.least(n, other_n) * 100 >= F.greatest(n, other_n) * SIMILARITY
    shared = (n + other_n) * (SIMILARITY / (100 + SIMILARITY))
    left = F.least(n - place, other_n - other_place) >= shared - 1e-6
    # Of larger sets the sketches share this much in proportion, less 4.5 standard deviations.
    in_sketch = shared / F.greatest(n, other_n) * SKETCH - (SIMILARITY / 100 - SKETCH_SHARED) * SKETCH
    left_in_sketch = SKETCH - F.greatest(place, other_place) >= in_sketch
    return sizes & F.when(F.greatest(n, other_n) <= SKETCH, left).otherwise(left_in_sketch)


def _signatures_agree(n: Column, signature: Column, other_n: Column, other_signature: Column) -> Column:
    """Whether two signatures differ in no more bits than similar sets of these sizes allow."""
    words = [F.bit_count(signature[f"w{i}"].bitwiseXOR(other_signature[f"w{i}"])) for i in range(SIGNATURE_WORDS)]
    bits = sum(words[1:], words[0])
    level = signature["level"]
    # The values that only one of the two sets has, as far as they count.
    apart = (n + other_n) * ((100 - SIMILARITY) / (100 + SIMILARITY)) / F.pow(F.lit(2.0), level)
    # Where only a part of the values counts: the expected number of bits and 4.5 standard deviations.
    expected = SIGNATURE_BITS / 2 * (1 - F.exp(apart * (-2 / SIGNATURE_BITS)))
    allowed = F.when(level == 0, apart + 1e-6).otherwise(expected + 4.5 * F.sqrt(apart))
    return (level != other_signature["level"]) | (bits <= allowed)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs with their full sets, those that are similar."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            if len(x) > SKETCH or len(y) > SKETCH:
                both = np.sort(np.concatenate((x[:SKETCH], y[:SKETCH])))
                twice = both[1:][both[1:] == both[:-1]]
                union = np.unique(both)[:SKETCH]
                if np.searchsorted(twice, union[-1], "right") < SKETCH_SHARED * len(union):
                    keep.append(False)
                    continue
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * shared >= SIMILARITY * (len(x) + len(y) - shared))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """The similar ones of ``pairs`` (a, b, and whether either has more shingles than a sketch holds)."""
    pairs = stored(pairs.distinct(), "pairs")
    ends = lambda df: df.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # A sketch that is not full is the whole set; only larger sets are made again from their texts.
    small = sketches.where(F.col("n") <= SKETCH).join(ends(pairs), "doc_id", "left_semi")
    large = texts.join(ends(pairs.where("large")), "doc_id", "left_semi").mapInArrow(_sets(None), _SETS).where(F.col("n") > SKETCH)
    sets = stored(small.unionByName(large).select("doc_id", "hashes"), "sets")
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("hashes").alias(f"{name}_set"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_set", "b_set")
    return stored(both.mapInArrow(_similar, "a long, b long"), "similar")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id that links of similar documents reach) and ``kept`` (whether
    that is its own).

    Documents are similar when they share three quarters of their distinct
    5-word shingles. One with fewer words is a single shingle; one without
    words, or null, is linked with nothing. Repeated rows are copies of each
    other; an empty table gives no rows; other columns are not read.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = stored(texts.mapInArrow(_sets(SKETCH), _SETS), "sketches")
    same = stored(sketches.where("n > 0").groupBy("same").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows")),
                  "same-sets")
    copies = sketches.where("n > 0").join(same.where("rows > 1"), "same").where("doc_id <> first").select("doc_id")
    distinct = sketches.where("n > 0").join(copies, "doc_id", "left_anti").select("doc_id", "n", "hashes")

    counts = sketches.select("hashes").mapInArrow(_count_buckets, "bucket int, count int") \
        .groupBy("bucket").agg(F.least(F.sum("count"), F.lit(2 ** 31 - 1)).cast("int").alias("count")).toArrow()
    frequency = np.zeros(FREQUENCY_BUCKETS, np.int32)  # the table above has no more rows than this
    frequency[counts.column("bucket").to_numpy()] = counts.column("count").to_numpy()
    entries = stored(distinct.mapInArrow(_list_entries(frequency), "value long, doc_id long, n long, place long"), "entries") \
        .repartition("value")  # one shuffle for both sides of the join below
    hubs = entries.groupBy("value").agg(F.min(F.struct("place", "doc_id", "n")).alias("hub"), F.count(F.lit(1)).alias("rows")) \
        .where("rows > 1").drop("rows")
    met = stored(entries.join(hubs, "value"), "met")
    pair = lambda x, y, n, other_n: [F.least(x, y).alias("a"), F.greatest(x, y).alias("b"),
                                     (F.greatest(n, other_n) > SKETCH).alias("large")]
    with_hub = met.where((F.col("doc_id") != F.col("hub.doc_id"))
                         & _may_be_similar(F.col("n"), F.col("place"), F.col("hub.n"), F.col("hub.place"))) \
        .select(*pair(F.col("doc_id"), F.col("hub.doc_id"), F.col("n"), F.col("hub.n")))
    signed = sketches.select("doc_id", "n", "signature")
    end = lambda name: signed.select(F.col("doc_id").alias(name), F.struct("n", "signature").alias(f"{name}_end"))
    agreeing = with_hub.distinct().join(end("a"), "a").join(end("b"), "b") \
        .where(_signatures_agree(F.col("a_end.n"), F.col("a_end.signature"), F.col("b_end.n"), F.col("b_end.signature")))
    links = _links(agreeing.select("a", "b", "large"), sketches, texts)
    of = components(links)
    placed = met.join(of, met["doc_id"] == of["id"], "left") \
        .select("value", "doc_id", "n", "place", F.coalesce("component", "doc_id").alias("component"))
    mixed = placed.groupBy("value").agg(F.min("component").alias("_low"), F.max("component").alias("_high")) \
        .where("_low <> _high").select("value")
    open_lists = stored(placed.join(mixed, "value"), "open-lists").join(signed.select("doc_id", "signature"), "doc_id") \
        .repartition("value")  # one shuffle for both sides
    x, y = open_lists.alias("x"), open_lists.alias("y")
    rest = x.join(y, (F.col("x.value") == F.col("y.value")) & (F.col("x.doc_id") < F.col("y.doc_id"))
                  & (F.col("x.component") != F.col("y.component"))
                  & _may_be_similar(F.col("x.n"), F.col("x.place"), F.col("y.n"), F.col("y.place"))
                  & _signatures_agree(F.col("x.n"), F.col("x.signature"), F.col("y.n"), F.col("y.signature"))) \
        .select(*pair(F.col("x.doc_id"), F.col("y.doc_id"), F.col("x.n"), F.col("y.n")))
    of = components(links.unionByName(_links(rest, sketches, texts)))

    rows = sketches.select("doc_id", "n", "same").join(same, "same", "left").join(of, F.col("first") == of["id"], "left")
    component = F.coalesce("component", "first", "doc_id")
    return rows.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                       (F.col("doc_id") == component).alias("kept"))


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents; one of each stays."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
