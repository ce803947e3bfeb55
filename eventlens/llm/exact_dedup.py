"""Exact duplicate texts by deterministic block naming.

A text is cut into blocks of fixed size. The distinct blocks of all texts are
sorted and numbered, so that a block's number stands for its bytes. Then pairs
of adjacent numbers are named in the same way, again and again, until each
document has one number. Two texts of equally many blocks have the same number
exactly if they are identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.store import stored
from eventlens.llm.text import ASCII_SPACE, let

BLOCK_BYTES = 4096


def _block_numbers(raw: Column, size: int) -> Column:
    """0 up to the last block; an empty text has one empty block."""
    return F.sequence(F.lit(0), F.floor(F.greatest(F.octet_length(raw) - 1, F.lit(0)) / size).cast("int"))


def _block(raw: Column, i: Column, size: int) -> Column:
    return F.substring(raw, i * size + 1, F.lit(size))


def _named_blocks(texts: DataFrame, size: int) -> tuple[DataFrame, int]:
    """A number for each distinct block, found by a hash of the block, and the
    seed of that hash. Blocks are compared by their bytes here; a seed under
    which two different blocks had the same hash is given up for the next."""
    blocks = texts.select("_raw", F.explode_outer(_block_numbers(F.col("_raw"), size)).alias("_i")) \
        .select(_block(F.col("_raw"), F.col("_i"), size).alias("block"))
    seed = 0
    while True:
        named = stored(blocks.distinct().sortWithinPartitions("block")
                       .select(F.xxhash64("block", F.lit(seed)).alias("hash"),
                               F.monotonically_increasing_id().alias("name")), "blocks")
        if named.groupBy("hash").count().where("count > 1").isEmpty():
            return named, seed
        seed += 1


def identities(docs: DataFrame, text: Column, keep: list[Column], size: int = BLOCK_BYTES) -> DataFrame:
    """The columns ``keep`` and the identity (``blocks``, ``name``) of every
    row's ``text``: equal for two rows exactly if their texts are identical."""
    raw = F.coalesce(text, F.lit("")).cast("binary")
    named, seed = _named_blocks(docs.select(raw.alias("_raw")), size)
    hashes = let(raw, lambda r: F.transform(_block_numbers(r, size),
                                            lambda i: F.xxhash64(_block(r, i, size), F.lit(seed))))
    rows = stored(docs.select(*keep, hashes.alias("_hashes")).withColumn("_row", F.monotonically_increasing_id()),
                  "rows")
    names = stored(rows.select("_row", F.size("_hashes").alias("blocks"), F.posexplode_outer("_hashes").alias("_at", "hash"))
                   .join(named, "hash").select("_row", "blocks", "_at", "name"), "names")
    done = [names.where("blocks = 1").select("_row", "blocks", "name")]
    width = names.agg(F.max("blocks")).first()[0] or 1
    names = names.where("blocks > 1")
    while width > 1:
        pairs = stored(names.groupBy("_row", "blocks", F.shiftright("_at", 1).alias("_at")).agg(
            F.max(F.when(F.col("_at") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("_at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right")), "pairs")
        named = stored(pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
                       .withColumn("name", F.monotonically_increasing_id()), "pair-names")
        names = stored(pairs.join(named, ["left", "right"]).select("_row", "blocks", "_at", "name"), "names")
        level_done = F.col("blocks") <= F.lit(2 ** len(done))
        done.append(names.where(level_done).select("_row", "blocks", "name"))
        names, width = names.where(~level_done), (width + 1) // 2
    named_rows = done[0]
    for part in done[1:]:
        named_rows = named_rows.unionByName(part)
    return rows.drop("_hashes").join(named_rows, "_row").drop("_row")


def without_spaces(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), ASCII_SPACE, "")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256`` (of the text without white space).

    Texts that differ in white space only are equal; a null text is an empty
    one. Of equal texts the one with the most code points stays, then the one
    with the smallest id. Repeated rows count in ``group_size`` each; an empty
    table gives no rows; other columns are not read.
    """
    plain = without_spaces(F.col(text))
    keep = [F.col(doc_id).alias("doc_id"), F.coalesce(F.char_length(text), F.lit(0)).alias("_chars"),
            F.sha2(plain.cast("binary"), 256).alias("text_sha256")]
    rows = stored(identities(docs, plain, keep), "identities")
    groups = rows.groupBy("blocks", "name").agg(
        F.count(F.lit(1)).alias("group_size"), F.min(F.struct(-F.col("_chars"), F.col("doc_id"))).alias("_best"))
    return rows.join(groups, ["blocks", "name"]) \
        .select("doc_id", F.col("_best.doc_id").alias("keep_id"), "group_size",
                (F.col("doc_id") == F.col("_best.doc_id")).alias("kept"), "text_sha256")


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of all documents stay when equal texts are kept once."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
