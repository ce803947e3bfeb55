"""Idempotent micro-batch sinks for ``foreachBatch``.

A stored table is a folder of snapshot versions ``v=<batch_id>``. Each batch
writes a complete new version next to the old ones and publishes it last, by
writing a ``_COMMITTED`` marker, so readers never see a half-written table
and a batch that is replayed after a failure finds its own version already
committed and does nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Batch ids of the committed versions of ``table``, ascending."""
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)):
            out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The latest committed version, or an empty frame of ``schema``."""
    versions = committed_versions(spark, table)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(table, f"v={versions[-1]}"))


def _publish(spark: SparkSession, df: DataFrame, table: str, batch_id: int) -> None:
    target = os.path.join(table, f"v={batch_id}")
    df.write.mode("overwrite").parquet(target)
    fs, _, jvm = _fs(spark, target)
    fs.create(jvm.org.apache.hadoop.fs.Path(target, MARKER), True).close()


def counter_sink(table: str, keys: list[str], measure: str, schema: str):
    """``foreachBatch`` function adding each batch's ``measure`` per key to the
    stored totals."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in committed_versions(spark, table):
            return
        previous = read_latest(spark, table, schema)
        merged = previous.unionByName(batch.select(*keys, measure)) \
            .groupBy(*keys).agg(F.sum(measure).alias(measure))
        _publish(spark, merged, table, batch_id)
    return write


def upsert_sink(table: str, keys: list[str], order: list[str], schema: str):
    """``foreachBatch`` function keeping, per key, the row greatest by
    ``order`` among the stored table and the batch (last write wins)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in committed_versions(spark, table):
            return
        cols = [c.split()[0] for c in schema.split(",")]
        previous = read_latest(spark, table, schema)
        both = previous.unionByName(batch.select(*cols))
        ranked = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                          *[c for c in cols if c not in keys])
        best = both.groupBy(*keys).agg(F.max(ranked).alias("_r"))
        _publish(spark, best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols if c not in keys]),
                 table, batch_id)
    return write


def committed_state(spark: SparkSession, table: str, parts: dict[str, str]) -> tuple[int | None, dict]:
    """The latest committed version of a multi-part state folder: its batch
    id and one DataFrame per part (empty frames of the given schemas when
    nothing is committed yet)."""
    versions = committed_versions(spark, table)
    if not versions:
        return None, {name: spark.createDataFrame([], schema) for name, schema in parts.items()}
    last = versions[-1]
    return last, {name: spark.read.schema(schema).parquet(os.path.join(table, f"v={last}", name))
                  for name, schema in parts.items()}


def publish_state(spark: SparkSession, table: str, batch_id: int, frames: dict[str, DataFrame]) -> None:
    """Write every part of a new state version, then commit it with one marker."""
    target = os.path.join(table, f"v={batch_id}")
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(os.path.join(target, name))
    fs, _, jvm = _fs(spark, target)
    fs.create(jvm.org.apache.hadoop.fs.Path(target, MARKER), True).close()
