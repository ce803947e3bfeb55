"""Streaming forms replayed over files in several micro-batches, with a
restart from the checkpoint, against the batch forms."""

import os
import tempfile

from pyspark.sql import functions as F

from eventlens.operators import ads as ad_ops
from eventlens.operators import behavior as beh_ops
from eventlens.operators import recommend as rec_ops
from eventlens.streaming import jobs
from eventlens.streaming.sinks import read_latest


def _split_into_files(spark, sf, table, parts, folder):
    df = spark.read.parquet(os.path.join(sf, f"{table}.parquet"))
    pieces = df.randomSplit([1.0] * parts, seed=3)
    return df, pieces


def _write(piece, folder, i):
    piece.write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def _bag(rows):
    return sorted(map(repr, rows))


def test_daily_ad_counts_stream_survives_restart(spark, sf0001):
    base = tempfile.mkdtemp(prefix="stream-")
    src, table, ckpt = (os.path.join(base, x) for x in ("src", "table", "ckpt"))
    df, pieces = _split_into_files(spark, sf0001, "ad_clicks", 3, src)
    _write(pieces[0], src, 0)
    jobs.daily_ad_counts(spark, src + "/*", table, ckpt).awaitTermination()
    _write(pieces[1], src, 1)
    _write(pieces[2], src, 2)
    jobs.daily_ad_counts(spark, src + "/*", table, ckpt).awaitTermination()
    got = read_latest(spark, table, "day date, province string, city string, ad_id bigint, clicks bigint")
    assert _bag(got.collect()) == _bag(ad_ops.daily_ad_counts(df).collect())


def test_behavior_totals_stream(spark, sf0001):
    base = tempfile.mkdtemp(prefix="stream-")
    src, table, ckpt = (os.path.join(base, x) for x in ("src", "table", "ckpt"))
    df, pieces = _split_into_files(spark, sf0001, "user_behavior", 2, src)
    _write(pieces[0], src, 0)
    jobs.behavior_running_totals(spark, src + "/*", table, ckpt).awaitTermination()
    _write(pieces[1], src, 1)
    jobs.behavior_running_totals(spark, src + "/*", table, ckpt).awaitTermination()
    got = read_latest(spark, table, "behavior string, events bigint")
    assert _bag(got.collect()) == _bag(beh_ops.behavior_totals(df).collect())


def test_latest_ratings_stream_matches_batch(spark, sf0001):
    base = tempfile.mkdtemp(prefix="stream-")
    src, table, ckpt = (os.path.join(base, x) for x in ("src", "table", "ckpt"))
    df = spark.read.parquet(os.path.join(sf0001, "ratings.parquet"))
    _write(df, src, 0)
    jobs.latest_ratings_upsert(spark, src + "/*", table, ckpt).awaitTermination()
    got = read_latest(spark, table, "user_id bigint, product_id bigint, ts bigint, file string, row bigint, "
                                    "score double").select("user_id", "product_id", "score", "ts")
    ordered = df.select("*", F.col("_metadata.row_index").alias("seq"))
    assert _bag(got.collect()) == _bag(rec_ops.latest_ratings(ordered).collect())


def test_message_relay_stream(spark, sf0001):
    base = tempfile.mkdtemp(prefix="stream-")
    src, out, ckpt = (os.path.join(base, x) for x in ("src", "out", "ckpt"))
    df = spark.read.parquet(os.path.join(sf0001, "ad_clicks.parquet"))
    _write(df, src, 0)
    jobs.ad_message_relay(spark, src + "/*", out, ckpt).awaitTermination()
    jobs.ad_message_relay(spark, src + "/*", out, ckpt).awaitTermination()
    got = spark.read.text(out).collect()
    assert sorted(r.value for r in got) == sorted(r.value for r in ad_ops.ad_message_relay(df).collect())


def test_hot_items_stream_runs(spark, sf0001):
    base = tempfile.mkdtemp(prefix="stream-")
    src, out, ckpt = (os.path.join(base, x) for x in ("src", "out", "ckpt"))
    df = spark.read.parquet(os.path.join(sf0001, "user_behavior.parquet"))
    _write(df, src, 0)
    jobs.hot_items(spark, src + "/*", out, ckpt).awaitTermination()
    assert os.path.isdir(out)


def test_click_blacklist_stream_equals_batch(spark, sf001):
    from eventlens.streaming.sinks import committed_state
    base = tempfile.mkdtemp(prefix="stream-")
    src, state, ckpt = (os.path.join(base, x) for x in ("src", "state", "ckpt"))
    df = spark.read.parquet(os.path.join(sf001, "ad_clicks.parquet")) \
        .select("*", F.col("_metadata.row_index").alias("seq"))
    n = df.count()
    cuts = [0, n // 3, 2 * n // 3, n]
    for i in range(3):
        piece = df.where((F.col("seq") >= cuts[i]) & (F.col("seq") < cuts[i + 1])).orderBy("seq").drop("seq")
        piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(src, f"part{i}"))
        if i != 1:
            jobs.click_blacklist(spark, src + "/*", state, ckpt, limit=30).awaitTermination()
    _, frames = committed_state(spark, state, jobs.BLACKLIST_PARTS)
    want = ad_ops.click_blacklist(df, 30)
    assert want.count() > 0
    assert _bag(frames["blacklist"].collect()) == _bag(want.collect())


def test_order_timeout_stream_with_state_equals_batch(spark, sf0001):
    from eventlens.operators import orders as order_ops
    base = tempfile.mkdtemp(prefix="stream-")
    src, out, ckpt = (os.path.join(base, x) for x in ("src", "out", "ckpt"))
    df = spark.read.parquet(os.path.join(sf0001, "order_events.parquet"))
    df.coalesce(1).write.parquet(os.path.join(src, "part0"))
    jobs.order_timeout(spark, src + "/*", out, ckpt, delay="2 days").awaitTermination()
    # A far-future row moves event time past every deadline (the end of a replay).
    sentinel = spark.createDataFrame([(-1, "create", "", 4_000_000_000)], "order_id long, action string, "
                                     "tx_id string, ts long")
    sentinel.write.parquet(os.path.join(src, "part1"))
    jobs.order_timeout(spark, src + "/*", out, ckpt, delay="2 days").awaitTermination()
    jobs.order_timeout(spark, src + "/*", out, ckpt, delay="2 days").awaitTermination()
    got = spark.read.parquet(out).where("order_id >= 0")
    want = order_ops.order_timeout(df)
    assert want.count() > 0
    assert _bag(got.select("order_id", "status", "create_ts", "pay_ts").collect()) == _bag(want.collect())


def test_hot_items_exact_stream_equals_batch(spark, sf0001):
    base = tempfile.mkdtemp(prefix="stream-")
    src, state, out, ckpt = (os.path.join(base, x) for x in ("src", "state", "out", "ckpt"))
    df = spark.read.parquet(os.path.join(sf0001, "user_behavior.parquet")) \
        .select("*", F.col("_metadata.row_index").alias("seq"))
    n = df.count()
    cuts = [0, n // 3, 2 * n // 3, n]
    for i in range(3):
        piece = df.where((F.col("seq") >= cuts[i]) & (F.col("seq") < cuts[i + 1])).orderBy("seq").drop("seq")
        piece.coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
        if i != 1:
            jobs.hot_items_exact(spark, src + "/*", state, out, ckpt).awaitTermination()
    # A far-future row closes every window (the end of a replay).
    end = spark.createDataFrame([(0, 0, 0, "pv", 4_000_000_000)],
                                "user_id long, item_id long, category_id int, behavior string, ts long")
    end.write.parquet(os.path.join(src, "part3"))
    jobs.hot_items_exact(spark, src + "/*", state, out, ckpt).awaitTermination()
    got = spark.read.parquet(os.path.join(out, "rankings")).drop("batch")
    want = beh_ops.hot_items(df)
    assert want.count() > 0
    assert _bag(got.collect()) == _bag(want.collect())


def test_hot_pages_exact_stream_equals_batch(spark, sf0001):
    from eventlens.operators import weblog
    base = tempfile.mkdtemp(prefix="stream-")
    src, state, out, ckpt = (os.path.join(base, x) for x in ("src", "state", "out", "ckpt"))
    df = spark.read.parquet(os.path.join(sf0001, "access_lines.parquet")) \
        .select("*", F.col("_metadata.row_index").alias("seq"))
    n = df.count()
    for i, (a, b) in enumerate([(0, n // 2), (n // 2, n)]):
        df.where((F.col("seq") >= a) & (F.col("seq") < b)).orderBy("seq").drop("seq").coalesce(1) \
            .write.parquet(os.path.join(src, f"part{i}"))
        jobs.hot_pages_exact(spark, src + "/*", state, out, ckpt).awaitTermination()
    # A made-up far-future request closes every window (the end of a replay).
    end = spark.createDataFrame([('0.0.0.0 - - [01/Jan/2096:00:00:00 +0000] "GET /end HTTP/1.1" 200 1 "-" "-"',)],
                                "line string")
    end.write.parquet(os.path.join(src, "part2"))
    jobs.hot_pages_exact(spark, src + "/*", state, out, ckpt).awaitTermination()
    got = spark.read.parquet(os.path.join(out, "rankings")).drop("batch").where("url <> '/end'")
    want = weblog.hot_pages(df)
    assert want.count() > 0
    assert _bag(got.collect()) == _bag(want.collect())
