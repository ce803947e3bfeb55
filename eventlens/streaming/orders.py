"""Order payments against provider receipts, two streams.

Both carry a watermark: once event time has passed a payment or receipt by the
time that its counterpart may take, it leaves the state and counts as unmatched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.orders import compare_sides
from eventlens.streaming.jobs import read_stream


def _sides(events: DataFrame, receipts: DataFrame, delay: str) -> tuple[DataFrame, DataFrame]:
    pays = events.where((F.col("action") == "pay") & (F.col("tx_id") != "")) \
        .select(F.col("tx_id").alias("pay_tx"), "order_id", F.col("ts").alias("pay_ts"), F.timestamp_seconds("ts").alias("pay_time"))
    seen = receipts.where(F.col("tx_id") != "") \
        .select(F.col("tx_id").alias("receipt_tx"), "channel", F.col("ts").alias("receipt_ts"), F.timestamp_seconds("ts").alias("receipt_time"))
    return pays.withWatermark("pay_time", delay), seen.withWatermark("receipt_time", delay)


def interval_join(events: DataFrame, receipts: DataFrame, lower: int = -10, upper: int = 20, delay: str = "1 hour",
                  how: str = "inner") -> DataFrame:
    """Pays with the receipts of their transaction from ``lower`` to ``upper``
    seconds after them; with ``how="full_outer"`` also those without one."""
    pays, seen = _sides(events, receipts, delay)
    near = F.expr(f"pay_tx = receipt_tx AND receipt_time >= pay_time + INTERVAL {lower} SECONDS "
                  f"AND receipt_time <= pay_time + INTERVAL {upper} SECONDS")
    return pays.join(seen, near, how) \
        .select(F.coalesce("pay_tx", "receipt_tx").alias("tx_id"), "order_id", "pay_ts", "channel", "receipt_ts")


def order_receipt_interval_join(spark: SparkSession, events: str, receipts: str, out: str, checkpoint: str, lower: int = -10,
                                upper: int = 20, delay: str = "1 hour", once: bool = True) -> StreamingQuery:
    """Write the pairs of pays and receipts arriving in two folders to ``out``."""
    pairs = interval_join(read_stream(spark, events, "order_events"), read_stream(spark, receipts, "receipts"), lower, upper, delay)
    return _append(pairs, out, checkpoint, once)


def reconciled(events: DataFrame, receipts: DataFrame, receipt_before: int = 3, receipt_after: int = 5, delay: str = "1 hour",
               quiet: str = "1 hour") -> DataFrame:
    """Each transaction's first pay and first receipt, matched or each on its own.

    The rows of a transaction are held until nothing came for it in ``quiet``
    of event time, and ``delay`` more for late ones. A copy that comes later
    still counts as a new transaction. The columns are those of
    ``operators.orders.reconcile_payments``.
    """
    none = lambda kind: F.lit(None).cast(kind)
    # Each side has a watermark of its own, so neither is late because the other is ahead.
    timed = lambda rows: rows.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", delay)
    pays = events.where((F.col("action") == "pay") & (F.col("tx_id") != "")) \
        .select("tx_id", "ts", F.struct(F.col("ts").alias("pay_ts"), "order_id").alias("pay"), none("struct<receipt_ts:long,channel:string>").alias("receipt"))
    seen = receipts.select("tx_id", "ts", none("struct<pay_ts:long,order_id:long>").alias("pay"), F.struct(F.col("ts").alias("receipt_ts"), "channel").alias("receipt"))
    sides = timed(pays).unionByName(timed(seen)) \
        .groupBy("tx_id", F.session_window("event_time", quiet)).agg(F.min("pay").alias("p"), F.min("receipt").alias("r"))
    return compare_sides(sides, receipt_before, receipt_after)


def reconcile_payments(spark: SparkSession, events: str, receipts: str, out: str, checkpoint: str, receipt_before: int = 3,
                       receipt_after: int = 5, delay: str = "1 hour", once: bool = True) -> StreamingQuery:
    """Write the comparison of pays and receipts arriving in two folders to
    ``out``, in a subfolder for each status, so unmatched ones are apart."""
    rows = reconciled(read_stream(spark, events, "order_events"), read_stream(spark, receipts, "receipts"), receipt_before, receipt_after, delay)
    return _append(rows, out, checkpoint, once, ["status"])


def _append(rows: DataFrame, out: str, checkpoint: str, once: bool, folders: list[str] = ()) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").partitionBy(*folders).option("path", out).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")).start()
