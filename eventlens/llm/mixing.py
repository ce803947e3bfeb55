"""Mix sources to target weights with thresholds on a hash of each document.

A document's hash decides its place in its source. Sizes are summed by source
and hash bucket; a source's budget ends in one of these buckets, and only that
one is summed again in finer buckets. The result is one threshold per source,
so documents are chosen by a filter, without sorting, and a larger budget keeps
all that a smaller one chose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.order import prefix_sums
from eventlens.llm.store import stored
from eventlens.llm.text import word_count

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2
BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to a table of sources with their ``source_size``.

    The sources, in code point order with null last, weigh ``weights`` in turn
    and share ``share`` of all sizes. No target exceeds ``most`` times its
    source's size; the excess is shared again by weight among the others until
    none does. Only sums over all sources reach the driver.
    """
    numbered = prefix_sums(sizes, [F.col("source").isNull(), F.col("source")], {"_n": F.lit(1).cast("long")})
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_n") % len(weights) + 1).cast("int"))
    weighed = stored(numbered.withColumn("_weight", weight), "sources")
    cap = F.col("source_size") * F.lit(float(most))
    budget = float(weighed.agg(F.sum("source_size")).first()[0] or 0) * share
    rate, full = 0.0, -1
    while True:
        over = cap <= F.col("_weight") * F.lit(rate)
        capped, weight_left, count = weighed.agg(
            F.coalesce(F.sum(F.when(over, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(~over, F.col("_weight"))), F.lit(0.0)),
            F.count(F.when(over, 1))).first()
        if count == full or not weight_left:
            break
        rate, full = (budget - capped) / weight_left, count
    return weighed.select("source", "source_size", F.least(cap, F.col("_weight") * F.lit(rate)).alias("target"))


def _boundary(sums: DataFrame, keys: list[str], bucket: str, wanted: str) -> DataFrame:
    """Per source, the first bucket at which the running sum reaches ``wanted``,
    with what is wanted of that bucket alone."""
    w = Window.partitionBy("source").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(w), F.lit(0))
    return sums.withColumn("_before", before) \
        .where((F.col("_before") < F.col(wanted)) & (F.col("_before") + F.col("size") >= F.col(wanted))) \
        .select(*keys, bucket, (F.col(wanted) - F.col("_before")).alias("_rest"), F.col("size").alias("_size"))


def _same_source(a: DataFrame, b: DataFrame) -> Column:
    return a["source"].eqNullSafe(b["_source"])


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", size: str = "size",
                weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """Add ``source_size``, ``target`` (of its source) and ``copies`` (how
    often the mix takes it, 0 to ``most``) to every document.

    Every document of a source is taken as often as the target holds the
    source whole, and those below the source's hash threshold once more.
    ``size`` is a long, not null. Rows with one id are taken alike; a null
    source is a source of its own; an empty table stays empty. Input columns
    with the names of the added ones are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    place = F.shiftrightunsigned(F.xxhash64(F.col(doc_id)), 64 - 2 * BITS)
    coarse, fine = F.shiftright(place, BITS), place.bitwiseAND((1 << BITS) - 1)
    narrow = docs.select(F.col(source).alias("source"), F.col(size).alias("size"), coarse.alias("_coarse"),
                         fine.alias("_fine"))
    sums = stored(narrow.groupBy("source", "_coarse").agg(F.sum("size").alias("size")), "buckets")
    targets = source_targets(sums.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(targets.withColumn("_whole", whole.cast("int"))
                     .withColumn("_part", F.col("target") - F.col("_whole") * F.col("source_size"))
                     .withColumnRenamed("source", "_source"), "targets")

    wanted = sums.join(targets, _same_source(sums, targets)).select("source", "_coarse", "size", "_part")
    edge = _boundary(wanted, ["source"], "_coarse", "_part") \
        .select(F.col("source").alias("_source"), F.col("_coarse").alias("_edge"), "_rest")
    within = narrow.join(edge, _same_source(narrow, edge) & (narrow["_coarse"] == edge["_edge"])) \
        .groupBy("source", "_edge", "_rest", "_fine").agg(F.sum("size").alias("size"))
    # The fine bucket at the edge is taken if that comes nearer to the target.
    last = _boundary(within, ["source", "_edge"], "_fine", "_rest") \
        .select(F.col("source").alias("_source"), (F.shiftleft(F.col("_edge"), BITS) + F.col("_fine")
                + F.when(F.col("_rest") * 2 >= F.col("_size"), 1).otherwise(0)).alias("_limit"))
    sources = targets.join(last.withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s")), "left") \
        .drop("_s")
    copies = F.col("_whole") + F.when(place < F.coalesce("_limit", F.lit(0)), 1).otherwise(0)
    return docs.join(sources, docs[source].eqNullSafe(sources["_source"])) \
        .select(*docs.columns, "source_size", "target", copies.cast("int").alias("copies"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats
    counted; a document's size is its number of words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target",
                                     (F.col("size") * F.col("copies")).alias("taken"))
