"""Streaming forms of the jobs: files arriving in a folder are read as a
stream with a declared schema, and results go to checkpointed sinks.

A restart with the same checkpoint folder continues where it stopped: the
source offsets come from the checkpoint, and the ``foreachBatch`` sinks skip
batches they already committed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators import ads as ad_ops
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming.sinks import counter_sink, upsert_sink


def read_stream(spark: SparkSession, path: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``table``'s layout arriving under ``path``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    return writer.start()


def behavior_running_totals(spark: SparkSession, src: str, table: str, checkpoint: str,
                            once: bool = True) -> StreamingQuery:
    """Per-behaviour totals, updated after each batch into a stored table."""
    counts = read_stream(spark, src, "user_behavior").groupBy("behavior").agg(F.count(F.lit(1)).alias("events"))
    sink = upsert_sink(table, ["behavior"], ["events"], "behavior string, events bigint")
    return _start(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint, once)


def daily_ad_counts(spark: SparkSession, src: str, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Each batch's clicks per day, province, city and ad added to stored
    totals; a replayed batch is not added twice."""
    clicks = read_stream(spark, src, "ad_clicks")
    per_batch = clicks.select(ad_ops.utc_day(F.col("ts_ms")).alias("day"), "province", "city", "ad_id",
                              F.lit(1).cast("long").alias("clicks"))
    sink = counter_sink(table, ["day", "province", "city", "ad_id"], "clicks",
                        "day date, province string, city string, ad_id bigint, clicks bigint")

    def write(batch: DataFrame, batch_id: int) -> None:
        sink(batch.groupBy("day", "province", "city", "ad_id").agg(F.sum("clicks").alias("clicks")), batch_id)

    return _start(per_batch.writeStream.foreachBatch(write), checkpoint, once)


def latest_ratings_upsert(spark: SparkSession, src: str, table: str, checkpoint: str,
                          once: bool = True) -> StreamingQuery:
    """Latest rating per (user, product) merged into a stored table by key;
    ties in time go to the later row (file, then row position)."""
    ratings = read_stream(spark, src, "ratings").select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    sink = upsert_sink(table, ["user_id", "product_id"], ["ts", "file", "row"],
                       "user_id bigint, product_id bigint, ts bigint, file string, row bigint, score double")
    return _start(ratings.writeStream.foreachBatch(sink), checkpoint, once)


def ad_message_relay(spark: SparkSession, src: str, out: str, checkpoint: str, delimiter: str = ",",
                     once: bool = True) -> StreamingQuery:
    """Clicks re-encoded as delimited messages written as text files (a
    Kafka sink takes the same ``value`` column)."""
    msgs = ad_ops.ad_message_relay(read_stream(spark, src, "ad_clicks"), delimiter)
    return _start(msgs.writeStream.format("text").option("path", out), checkpoint, once)


def hot_items(spark: SparkSession, src: str, out: str, checkpoint: str, size: str = "1 hour",
              slide: str = "5 minutes", n: int = 5, once: bool = True) -> StreamingQuery:
    """Top items per sliding window, emitted once the watermark (highest time
    seen, no delay) passes the window end; each closed window is ranked in
    ``foreachBatch`` and appended as Parquet. The watermark advances per
    micro-batch, so rows behind the time already seen are dropped per batch
    rather than per row."""
    views = read_stream(spark, src, "user_behavior").where(F.col("behavior") == "pv") \
        .withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", "0 seconds")
    counts = views.groupBy(F.window("event_time", size, slide), "item_id").agg(F.count(F.lit(1)).alias("views"))

    def write(batch: DataFrame, batch_id: int) -> None:
        from eventlens.operators.windows import top_n_per_window
        ranked = top_n_per_window(batch.select(F.col("window.end").alias("window_end"), "item_id", "views"),
                                  "window_end", "item_id", "views", n)
        ranked.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{out}/batch_id={batch_id}")

    return _start(counts.writeStream.outputMode("append").foreachBatch(write), checkpoint, once)


BLACKLIST_PARTS = {"blacklist": "user_id bigint, ad_id bigint, day date, ts_ms bigint",
                   "totals": "day date, user_id bigint, ad_id bigint, clicks bigint"}


def blacklist_batch(batch: DataFrame, blacklist: DataFrame, totals: DataFrame, limit: int
                    ) -> tuple[DataFrame, DataFrame]:
    """Apply one micro-batch (rows carry their arrival order ``seq``) to the
    blacklist and the per-(day, user, ad) totals of kept clicks, exactly as if
    its rows arrived one by one: listed users' rows are dropped; a kept row
    that brings its group to ``limit`` lists the user, and the user's later
    rows in the batch are dropped too."""
    from pyspark.sql import Window
    keyed = batch.withColumn("day", ad_ops.utc_day(F.col("ts_ms"))) \
        .join(blacklist.select("user_id"), "user_id", "left_anti")
    prior = totals.select("day", "user_id", "ad_id", F.col("clicks").alias("_before"))
    w = Window.partitionBy("day", "user_id", "ad_id").orderBy("seq")
    counted = keyed.join(prior, ["day", "user_id", "ad_id"], "left") \
        .withColumn("_n", F.coalesce(F.col("_before"), F.lit(0)) + F.row_number().over(w))
    hits = counted.where(F.col("_n") == limit).groupBy("user_id") \
        .agg(F.min(F.struct("seq", "ad_id", "day", "ts_ms")).alias("h"))
    listed = hits.select("user_id", "h.ad_id", "h.day", "h.ts_ms")
    cut = hits.select("user_id", F.col("h.seq").alias("_cut"))
    kept = counted.join(cut, "user_id", "left").where(F.col("_cut").isNull() | (F.col("seq") <= F.col("_cut")))
    added = kept.groupBy("day", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    new_totals = totals.unionByName(added).groupBy("day", "user_id", "ad_id").agg(F.sum("clicks").alias("clicks"))
    return blacklist.unionByName(listed), new_totals


def click_blacklist(spark: SparkSession, src: str, state: str, checkpoint: str, limit: int = 30,
                    files_per_trigger: int | None = 1, once: bool = True) -> StreamingQuery:
    """Permanent click blacklist kept across batches: every batch re-reads the
    stored blacklist and totals, applies its rows in arrival order and commits
    a new version; a replayed batch finds its version committed and skips."""
    from eventlens.streaming.sinks import committed_state, publish_state
    clicks = read_stream(spark, src, "ad_clicks", files_per_trigger).select(
        "*", F.struct(F.col("_metadata.file_modification_time"), F.col("_metadata.file_path"),
                      F.col("_metadata.row_index")).alias("seq"))

    def write(batch: DataFrame, batch_id: int) -> None:
        last, frames = committed_state(batch.sparkSession, state, BLACKLIST_PARTS)
        if last is not None and last >= batch_id:
            return
        blacklist, totals = blacklist_batch(batch, frames["blacklist"], frames["totals"], limit)
        publish_state(batch.sparkSession, state, batch_id, {"blacklist": blacklist, "totals": totals})

    return _start(clicks.writeStream.foreachBatch(write), checkpoint, once)


ORDER_OUT = "order_id long, status string, create_ts long, pay_ts long"
ORDER_STATE = "create_ts long, pays array<long>"


def _order_state_fn(timeout: int):
    def update(key, batches, state):
        import pandas as pd
        (order_id,) = key
        if state.hasTimedOut:
            create_ts, pays = state.get
            state.remove()
            if create_ts is not None:
                ok = sorted(p for p in (pays or []) if create_ts <= p <= create_ts + timeout)
                yield pd.DataFrame({"order_id": [order_id], "status": ["paid" if ok else "timeout"],
                                    "create_ts": [create_ts], "pay_ts": [ok[0] if ok else None]})
            return
        create_ts, pays = state.get if state.exists else (None, [])
        pays = list(pays or [])
        for pdf in batches:
            creates = pdf.loc[pdf["action"] == "create", "ts"]
            if len(creates):
                first = int(creates.min())
                create_ts = first if create_ts is None else min(create_ts, first)
            pays.extend(int(t) for t in pdf.loc[pdf["action"] == "pay", "ts"])
        state.update((create_ts, sorted(set(pays))))
        deadline = (create_ts + timeout) if create_ts is not None else (max(pays) + timeout if pays else 0)
        state.setTimeoutTimestamp(deadline * 1000 + 1)
        return
        yield
    return update


def order_timeout(spark: SparkSession, src: str, out: str, checkpoint: str, timeout: int = 900,
                  delay: str = "5 minutes", once: bool = True) -> StreamingQuery:
    """Each created order as 'paid' or 'timeout', emitted once event time
    (the watermark, highest time minus ``delay``) passes create + timeout.
    Per-order state keeps the earliest create and the pay times seen; orders
    with pays but no create are dropped at their own deadline."""
    from pyspark.sql.streaming.state import GroupStateTimeout
    ev = read_stream(spark, src, "order_events").withColumn("event_time", F.timestamp_seconds("ts")) \
        .withWatermark("event_time", delay)
    result = ev.groupBy("order_id").applyInPandasWithState(
        _order_state_fn(timeout), ORDER_OUT, ORDER_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return _start(result.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, once)


def _ordered(df: DataFrame) -> DataFrame:
    """Arrival order of streamed file rows: file time, file, row position."""
    return df.select("*", F.struct(F.col("_metadata.file_modification_time").alias("mtime"),
                                   F.col("_metadata.file_path").alias("path"),
                                   F.col("_metadata.row_index").alias("row")).alias("seq"))


def windowed_top_n_batch(batch: DataFrame, prev_max, open_counts: DataFrame, key: str, t: str, size: int,
                         slide: int, lateness: int = 0, where: Column | None = None, range_rows: int = 1 << 17):
    """One micro-batch of an ordered stream counted into sliding windows.

    ``prev_max`` is the highest time seen in earlier batches (a scalar kept in
    the job's state). Within the batch each row's high-water mark adds the
    rows before it (a range-partitioned running maximum), so a row counts in
    exactly the windows whose end plus ``lateness`` is above the time seen
    before it, as if rows arrived one at a time.

    Returns ``(counts, late, batch_max)``: ``open_counts`` plus this batch's
    counts per (key, window_end), the counted rows (``where``) too late for
    every window, and the batch's highest time (over all rows)."""
    from eventlens.operators.windows import keyed_prior_max, sliding_counts, window_start_bounds
    bucket = F.struct(F.col("seq.mtime"), F.col("seq.path"), F.floor(F.col("seq.row") / F.lit(range_rows)))
    seen = keyed_prior_max(batch, [], [F.col("seq")], F.col(t), "_m", bucket)
    m = F.greatest(F.col("_m"), F.lit(prev_max)) if prev_max is not None else F.col("_m")
    rows = seen.withColumn("min_end", m - F.lit(lateness))
    if where is not None:
        rows = rows.where(where)
    lo, hi = window_start_bounds(F.col(t), size, slide, F.col("min_end"))
    late = rows.where(lo > hi).drop("_m", "min_end", "seq")
    counts = sliding_counts(rows.where(lo <= hi), [key], t, size, slide, min_end="min_end", out="views") \
        .select(key, "window_end", "views")
    merged = open_counts.unionByName(counts).groupBy(key, "window_end").agg(F.sum("views").alias("views"))
    return merged, late, batch.agg(F.max(t)).first()[0]


def _ordered_top_n(spark: SparkSession, rows: DataFrame, key: str, t: str, counted: Column, state: str,
                   out: str, checkpoint: str, size: int, slide: int, n: int, lateness: int,
                   once: bool) -> StreamingQuery:
    """Top-``n`` keys per sliding window over an ordered stream, exact per
    row: the high-water mark and the counts of open windows live in versioned
    state; after each batch the windows that can no longer change (end plus
    ``lateness`` at or below the highest time seen) are ranked and appended to
    ``out``/rankings, and counted rows too late for every window go to
    ``out``/late. A replayed batch finds its state version committed and is
    skipped."""
    from eventlens.operators.windows import top_n_per_window
    from eventlens.streaming.sinks import committed_state, publish_state
    key_type = rows.schema[key].dataType.simpleString()
    parts = {"hwm": "m long", "open": f"{key} {key_type}, window_end long, views long"}

    def write(batch: DataFrame, batch_id: int) -> None:
        last, frames = committed_state(batch.sparkSession, state, parts)
        if last is not None and last >= batch_id:
            return
        prev = frames["hwm"].agg(F.max("m")).first()[0]
        merged, late, bmax = windowed_top_n_batch(batch, prev, frames["open"], key, t, size, slide,
                                                  lateness=lateness, where=counted)
        known = [x for x in (prev, bmax) if x is not None]
        new_max = max(known) if known else None
        if new_max is None:
            closed, still_open = merged.limit(0), merged
        else:
            done = F.col("window_end") + F.lit(lateness) <= F.lit(new_max)
            closed, still_open = merged.where(done), merged.where(~done)
        ranked = top_n_per_window(closed, "window_end", key, "views", n) \
            .select(F.timestamp_seconds("window_end").alias("window_end"), F.col("rank").cast("int"), key, "views")
        ranked.write.mode("overwrite").parquet(f"{out}/rankings/batch={batch_id}")
        late.write.mode("overwrite").parquet(f"{out}/late/batch={batch_id}")
        hwm = batch.sparkSession.createDataFrame([(new_max,)], parts["hwm"])
        publish_state(batch.sparkSession, state, batch_id, {"hwm": hwm, "open": still_open})

    return _start(rows.writeStream.foreachBatch(write), checkpoint, once)


def hot_items_exact(spark: SparkSession, src: str, state: str, out: str, checkpoint: str, size: int = 3600,
                    slide: int = 300, n: int = 5, files_per_trigger: int | None = 1,
                    once: bool = True) -> StreamingQuery:
    """Streaming top-``n`` viewed items per sliding window with the per-row
    rule of the batch job; the high-water mark moves with rows of any
    behaviour, only page views count."""
    ub = _ordered(read_stream(spark, src, "user_behavior", files_per_trigger))
    return _ordered_top_n(spark, ub, "item_id", "ts", F.col("behavior") == "pv", state, out, checkpoint,
                          size, slide, n, 0, once)


def hot_pages_exact(spark: SparkSession, src: str, state: str, out: str, checkpoint: str, size: int = 600,
                    slide: int = 5, n: int = 5, lateness: int = 61, files_per_trigger: int | None = 1,
                    once: bool = True) -> StreamingQuery:
    """Streaming top-``n`` pages of the web log per sliding window, with the
    allowed lateness of the batch job and a side output of requests that
    arrived too late for every window."""
    from eventlens.operators.weblog import STATIC_EXTENSIONS, page_requests, url_extension
    lines = _ordered(read_stream(spark, src, "access_lines", files_per_trigger))
    requests = page_requests(lines)
    counted = (F.col("method") == "GET") & ~url_extension(F.col("url")).isin(STATIC_EXTENSIONS)
    return _ordered_top_n(spark, requests, "url", "t", counted, state, out, checkpoint, size, slide, n,
                          lateness, once)
