"""Contiguous shards of near equal size, cut from a global running sum of bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.order import prefix_sums

SHARDS = 40
ROW_OVERHEAD = 16


def shard_by_size(rows: DataFrame, order: str, size: str, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (position in the shard,
    gapless from 0) to every row.

    Rows stand in the order of the column ``order``. The total size is cut at
    equal targets, and a row goes to the shard that holds its middle byte, so a
    shard misses its target by less than the rows at its two ends. ``size`` is
    a positive long. Rows that tie in ``order`` stay together as far as the
    cuts allow; a null ``order`` comes first; an empty table stays empty. Input
    columns named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    placed = prefix_sums(rows, [F.col(order)], {"_bytes": F.col(size), "_row": F.lit(1).cast("long")})
    total = rows.agg(F.sum(size)).first()[0] or 1
    middle = (F.col("_bytes") * 2 + F.col(size)) / F.lit(2.0 * total)
    sharded = placed.withColumn("shard", F.least(F.floor(middle * shards), F.lit(shards - 1)).cast("int"))
    first = sharded.groupBy("shard").agg(F.min("_row").alias("_first"))
    return sharded.join(first, "shard") \
        .select(*rows.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """A shard and slot for every document. A document's size is its text's
    UTF-8 bytes plus a fixed overhead per row; a null text has no bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    sizes = docs.select("doc_id", (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
    return shard_by_size(sizes, "doc_id", "size", shards) \
        .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                F.lit(None).cast("int").alias("grown_shard"))
