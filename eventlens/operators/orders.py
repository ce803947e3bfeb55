"""Order payment analytics: timeouts, reconciliation with provider receipts,
interval and window joins, and create-then-pay pattern matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pays(events: DataFrame) -> DataFrame:
    return events.where(F.col("action") == "pay")


def order_timeout(events: DataFrame, timeout: int = 900) -> DataFrame:
    """Each created order with status 'paid' when a pay falls within
    ``[create, create + timeout]`` (bound included), else 'timeout'."""
    creates = events.where(F.col("action") == "create").groupBy("order_id").agg(F.min("ts").alias("create_ts"))
    pays = _pays(events).select("order_id", F.col("ts").alias("p"))
    in_time = creates.join(pays, "order_id", "inner") \
        .where((F.col("p") >= F.col("create_ts")) & (F.col("p") <= F.col("create_ts") + timeout)) \
        .groupBy("order_id").agg(F.min("p").alias("pay_ts"))
    out = creates.join(in_time, "order_id", "left")
    return out.select("order_id", F.when(F.col("pay_ts").isNotNull(), "paid").otherwise("timeout").alias("status"),
                      "create_ts", "pay_ts")


def reconcile_payments(events: DataFrame, receipts: DataFrame, receipt_before: int = 3,
                       receipt_after: int = 5) -> DataFrame:
    """Per transaction id: 'matched' when the earliest receipt lies within
    ``[pay - receipt_before, pay + receipt_after]`` of the earliest pay, else
    'unmatched_pay' and/or 'unmatched_receipt' rows."""
    pays = _pays(events).where(F.col("tx_id").isNotNull() & (F.col("tx_id") != "")).distinct() \
        .groupBy("tx_id").agg(F.min(F.struct(F.col("ts").alias("pay_ts"), "order_id")).alias("p"))
    recs = receipts.distinct().groupBy("tx_id").agg(
        F.min(F.struct(F.col("ts").alias("receipt_ts"), "channel")).alias("r"))
    return compare_sides(pays.join(recs, "tx_id", "full_outer"), receipt_before, receipt_after)


def compare_sides(both: DataFrame, receipt_before: int, receipt_after: int) -> DataFrame:
    """The matched row, or the unmatched ones, of each transaction's first pay
    ``p`` (pay_ts, order_id) and first receipt ``r`` (receipt_ts, channel)."""
    diff = F.col("r.receipt_ts") - F.col("p.pay_ts")
    ok = F.col("p").isNotNull() & F.col("r").isNotNull() & (diff >= -receipt_before) & (diff <= receipt_after)
    no_long, no_str = F.lit(None).cast("long"), F.lit(None).cast("string")

    def row(status, order_id, pay_ts, channel, receipt_ts):
        return F.struct(F.lit(status).alias("status"), order_id.alias("order_id"), pay_ts.alias("pay_ts"),
                        channel.alias("channel"), receipt_ts.alias("receipt_ts"))

    matched = row("matched", F.col("p.order_id"), F.col("p.pay_ts"), F.col("r.channel"), F.col("r.receipt_ts"))
    lone_pay = row("unmatched_pay", F.col("p.order_id"), F.col("p.pay_ts"), no_str, no_long)
    lone_receipt = row("unmatched_receipt", no_long, no_long, F.col("r.channel"), F.col("r.receipt_ts"))
    # One pass over the joined rows: each gives its matched row or its
    # unmatched sides.
    outs = F.when(ok, F.array(matched)).otherwise(F.array(
        F.when(F.col("p").isNotNull(), lone_pay), F.when(F.col("r").isNotNull(), lone_receipt)))
    return both.select("tx_id", F.explode(outs).alias("o")).where(F.col("o").isNotNull()) \
        .select("tx_id", "o.status", "o.order_id", "o.pay_ts", "o.channel", "o.receipt_ts")


def order_receipt_interval_join(events: DataFrame, receipts: DataFrame, lower: int = -10,
                                upper: int = 20) -> DataFrame:
    """Pays and receipts of the same non-empty transaction id with
    ``pay + lower <= receipt <= pay + upper``: an equi-join on the id with a
    range condition, so each id's pairs are found within its own partition."""
    pays = _pays(events).where(F.col("tx_id") != "").select("tx_id", "order_id", F.col("ts").alias("pay_ts"))
    recs = receipts.where(F.col("tx_id") != "").select("tx_id", "channel", F.col("ts").alias("receipt_ts"))
    return pays.join(recs, "tx_id", "inner") \
        .where((F.col("receipt_ts") >= F.col("pay_ts") + lower) & (F.col("receipt_ts") <= F.col("pay_ts") + upper)) \
        .select("tx_id", "order_id", "pay_ts", "channel", "receipt_ts")


def pay_receipt_window_join(events: DataFrame, receipts: DataFrame, size: int = 5) -> DataFrame:
    """Pays and receipts of the same transaction in the same tumbling window."""
    pays = _pays(events).where(F.col("tx_id") != "").select(
        "tx_id", F.col("ts").alias("pay_ts"), (F.col("ts") - F.pmod("ts", F.lit(size))).alias("w"))
    recs = receipts.where(F.col("tx_id") != "").select(
        "tx_id", F.col("ts").alias("receipt_ts"), (F.col("ts") - F.pmod("ts", F.lit(size))).alias("w"))
    return pays.join(recs, ["tx_id", "w"], "inner") \
        .select(F.timestamp_seconds("w").alias("window_start"), "tx_id", "pay_ts", "receipt_ts")


def order_pay_pattern(events: DataFrame, within: int = 900) -> DataFrame:
    """Every create row paired with the next pay row of its order (rows in
    time, then table order); 'paid' when ``pay - create < within`` (strict),
    otherwise 'timeout' with no pay time."""
    w = Window.partitionBy("order_id").orderBy("ts", "seq").rowsBetween(1, Window.unboundedFollowing)
    nxt = F.min(F.when(F.col("action") == "pay", F.struct("ts", "seq"))).over(w)
    paired = events.where(F.col("order_id").isNotNull()).withColumn("_pay", nxt).where(F.col("action") == "create")
    paid = F.col("_pay").isNotNull() & (F.col("_pay.ts") - F.col("ts") < within)
    return paired.select("order_id", F.col("ts").alias("create_ts"),
                         F.when(paid, "paid").otherwise("timeout").alias("status"),
                         F.when(paid, F.col("_pay.ts")).alias("pay_ts"))
