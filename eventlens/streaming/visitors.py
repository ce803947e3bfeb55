"""Page views, distinct viewers and sessions of the behaviour stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.windows import floor_to, keyed_prior_max
from eventlens.session import materialize
from eventlens.streaming.jobs import _ordered, _start, read_stream
from eventlens.streaming.sinks import committed_state, publish_state

RANGE_ROWS = 1 << 17


def page_viewers(spark: SparkSession, src: str, state: str, out: str, checkpoint: str, size: int = 5, slide: int = 1,
                 once: bool = True) -> StreamingQuery:
    """Page views (``pv``) and exact distinct viewers (``uv``) per window of
    ``size`` seconds starting every ``slide`` seconds.

    As in the batch job, a row counts only in windows that end after the
    highest time before it. That time and each open window's viewers are kept
    in ``state``. A window is written to ``out`` once event time has reached its
    end. A batch that is replayed after a failure is written once.
    """
    parts = {"high": "m long", "open": "start long, user_id long, views long"}

    def write(batch: DataFrame, batch_id: int) -> None:
        last, frames = committed_state(batch.sparkSession, state, parts)
        if last is not None and last >= batch_id:
            return
        high = frames["high"].agg(F.max("m")).first()[0]
        ranges = F.struct("seq.mtime", "seq.path", F.floor(F.col("seq.row") / F.lit(RANGE_ROWS)))
        seen = keyed_prior_max(batch, [], [F.col("seq")], F.col("ts"), "_m", ranges) \
            .withColumn("_m", F.greatest("_m", F.lit(high).cast("long"))).where(F.col("behavior") == "pv")
        first = lambda time: floor_to(time - F.lit(size), slide) + F.lit(slide)
        starts = seen.withColumns({"_from": F.greatest(first(F.col("ts")), first(F.col("_m"))), "_to": floor_to(F.col("ts"), slide)}) \
            .where("_from <= _to").select(F.explode(F.sequence("_from", "_to", F.lit(slide))).alias("start"), "user_id")
        viewers = materialize(frames["open"].unionByName(starts.withColumn("views", F.lit(1).cast("long")))
                              .groupBy("start", "user_id").agg(F.sum("views").alias("views")))
        now = max((m for m in (high, batch.agg(F.max("ts")).first()[0]) if m is not None), default=None)
        closed = F.col("start") + F.lit(size) <= F.lit(now).cast("long") if now is not None else F.lit(False)
        viewers.where(closed).groupBy("start").agg(F.sum("views").alias("pv"), F.count("*").alias("uv")) \
            .select(F.timestamp_seconds("start").alias("window_start"), F.timestamp_seconds(F.col("start") + F.lit(size)).alias("window_end"), "pv", "uv") \
            .write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        publish_state(batch.sparkSession, state, batch_id, {"high": batch.sparkSession.createDataFrame([(now,)], parts["high"]), "open": viewers.where(~closed)})

    return _start(_ordered(read_stream(spark, src, "user_behavior")).writeStream.foreachBatch(write), checkpoint, once)


def session_counts(spark: SparkSession, src: str, out: str, checkpoint: str, gap_ms: int = 500, delay: str = "3 hours",
                   once: bool = True) -> StreamingQuery:
    """Events per user session, written once event time is ``delay`` past its
    end. Until then a late row may join a session, or two into one."""
    rows = read_stream(spark, src, "user_behavior").where(F.col("user_id").isNotNull()) \
        .withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", delay)
    sessions = rows.groupBy("user_id", F.session_window("event_time", f"{gap_ms} milliseconds").alias("session")).agg(F.count("*").alias("events")) \
        .select("user_id", F.col("session.start").alias("session_start"), F.col("session.end").alias("session_end"), "events")
    return _start(sessions.writeStream.format("parquet").option("path", out), checkpoint, once)
