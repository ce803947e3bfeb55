"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. ``run`` writes every
stage's result to the shared checkpoint folder and reads it back, so a lost
executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import exact_dedup, mixing, near_dedup, packing, quality
from eventlens.llm.store import stored
from eventlens.llm.text import word_count


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    scored = quality.quality_scores(docs, quality.documents_model(spark, data_dir, docs))
    return scored.where(F.col("score") >= quality.THRESHOLD).select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each text."""
    rows = _numbered(docs)
    decisions = exact_dedup.exact_duplicates(rows.withColumn("_id", F.struct("doc_id", "_row")), "_id")
    return _only(rows, decisions.where("kept").select("doc_id._row")).select(*docs.columns)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id."""
    rows = _numbered(docs)
    groups = near_dedup.near_duplicates(rows, "_row").select(F.col("doc_id").alias("_row"), "component_id")
    first = rows.select("doc_id", "_row").join(groups, "_row") \
        .groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("_first"))
    return _only(rows, first.select("_first._row")).select(*docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a fixed number for each row: its id, unless some are null or repeated."""
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def _only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    return rows.join(stored(kept, "kept"), "_row", "left_semi")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, up to twice."""
    mixed = mixing.mix_sources(docs.withColumn("_words", word_count(F.col("text"))), size="_words")
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of token sequences, with their ids."""
    return packing.pack(docs, packing.word_ids(), end_id=2)


STAGES = [
    ("quality", keep_good),
    ("exact dedup", keep_distinct),
    ("near dedup", keep_dissimilar),
    ("mix sources", mix),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
