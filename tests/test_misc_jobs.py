"""Jobs without a SQL statement, checked against brute force, round trips or laws."""

import gzip
import math
import os
import random
import tempfile

from pyspark.sql import functions as F

from eventlens.functions.strings import java_string_hash
from eventlens.operators import cells, sensors
from eventlens.plans import behavior, recommend
from eventlens.sources import files


def _java_hash(s, factor):
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    h = h - (1 << 32) if h >= 1 << 31 else h
    v = (h * factor) & 0xFFFFFFFF
    return v - (1 << 32) if v >= 1 << 31 else v


def test_java_string_hash(spark):
    names = ["", "a", " Kettle 2000 ", "häst ✓", "😀 emoji", "x" * 300, None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.h for r in df.select(java_string_hash(F.col("name"), 23).alias("h")).collect()]
    assert got == [None if n is None else _java_hash(n, 23) for n in names]
    assert _java_hash("hello", 1) == 99162322


def _trend_replay(rows, d):
    out = []
    for user in sorted({r[0] for r in rows}):
        prev = armed = latest = None
        for _, t, v in sorted([r for r in rows if r[0] == user], key=lambda r: r[1]):
            if armed is not None and t > armed:
                out.append((user, armed, latest))
                armed = None
            if prev is not None:
                if v > prev and armed is None:
                    armed = t + d
                elif v < prev:
                    armed = None
            prev = latest = v
        if armed is not None:
            out.append((user, armed, latest))
    return sorted(out)


def test_rising_trend_alerts_replay(spark):
    rnd = random.Random(3)
    rows, t = [], 0
    for i in range(300):
        t += rnd.choice([0, 2, 5, 9, 15])
        rows.append((rnd.choice([1, 2, 3]), t, float(rnd.randint(0, 6))))
    df = spark.createDataFrame([(i, u, t * 1_000_000, v, i) for i, (u, t, v) in enumerate(rows)],
                               "event_id long, user_id long, ts_us long, value double, seq long") \
        .select("event_id", "user_id", F.timestamp_micros("ts_us").alias("ts"), "value", "seq")
    want = _trend_replay(rows, 10)
    for chunk_rows in (1 << 16, 7):
        got = sorted((r.user_id, int(r.alert_time.timestamp()), r.value)
                     for r in sensors.rising_trend_alerts(df, 10, chunk_rows=chunk_rows).collect())
        assert got == want and len(got) > 5


def test_sample_behavior_bounds_and_seed(spark, sf001):
    n = spark.read.parquet(os.path.join(sf001, "user_behavior.parquet")).count()
    for f, rep in [(0.01, False), (0.3, False), (1.5, True)]:
        a = behavior.sample_behavior(spark, sf001, f, rep, seed=7)
        count = a.count()
        assert abs(count - n * f) <= 5 * math.sqrt(n * f) + 5
        again = behavior.sample_behavior(spark, sf001, f, rep, seed=7)
        assert sorted(map(repr, a.collect())) == sorted(map(repr, again.collect()))


def test_als_laws(spark, sf001):
    factors = recommend.als_train(spark, sf001)
    rows = factors.collect()
    assert all(len(r.features) == 5 and all(math.isfinite(x) for x in r.features) for r in rows)
    ratings = spark.read.parquet(os.path.join(sf001, "ratings.parquet"))
    assert sum(1 for r in rows if r.kind == "user") == ratings.select("user_id").distinct().count()
    vec = {(r.kind, r.id): r.features for r in rows}
    pairs = ratings.groupBy("user_id", "product_id").agg(F.avg("score").alias("s")).collect()
    mean = sum(p.s for p in pairs) / len(pairs)
    model_se = sum((p.s - sum(a * b for a, b in zip(vec[("user", p.user_id)], vec[("product", p.product_id)]))) ** 2
                   for p in pairs)
    base_se = sum((p.s - mean) ** 2 for p in pairs)
    assert model_se < base_se
    rmse = recommend.rating_rmse(spark, sf001).first()
    assert rmse.n == ratings.count() and 0 <= rmse.rmse < ratings.agg(F.stddev_pop("score")).first()[0]


def test_user_recommendations_laws(spark, sf001):
    recs = recommend.user_recommendations(spark, sf001).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        assert all(a.score >= b.score and a.score > 0 for a, b in zip(rows, rows[1:]))


def test_factor_similarity_laws(spark, sf001):
    rows = recommend.factor_similarity(spark, sf001).collect()
    got = {(r.product_id, r.other_id): r.score for r in rows}
    assert got and all(0.4 < s <= 1 + 1e-9 for s in got.values())
    assert all(abs(got[(b, a)] - s) < 1e-9 for (a, b), s in got.items())


def test_filter_cell_rows_keeps_missing(spark):
    data = [(1, "f", "click", 1, 7.0), (1, "f", "view", 2, 1.0), (2, "f", "click", 3, 10.0), (3, "f", "view", 4, 2.0)]
    df = spark.createDataFrame(data, "row_key long, family string, qualifier string, version long, value double")
    kept = {r.row_key for r in cells.filter_cell_rows(df, [("f", "click", ">=", "5")]).collect()}
    # bytes of "10.0" sort before "5", so row 2 is dropped as in a byte comparison
    assert kept == {1, 3}
    assert {r.row_key for r in cells.filter_cell_rows(df, [("f", "click", ">=", "5")], keep_missing=False)
            .collect()} == {1}


def test_export_round_trip_with_codecs(spark, sf001):
    visits = spark.read.parquet(os.path.join(sf001, "visit_actions.parquet"))
    expected = sorted(r.line for r in files.delimited_lines(visits).collect())
    base = tempfile.mkdtemp(prefix="export-")
    for codec in ["none", "gzip", "bzip2", "deflate"]:
        out = os.path.join(base, codec)
        files.write_delimited(visits, out, "_", codec)
        back = sorted(r.value for r in spark.read.text(out).collect())
        assert back == expected
    gz = [f for f in os.listdir(os.path.join(base, "gzip")) if f.endswith(".gz")]
    with gzip.open(os.path.join(base, "gzip", gz[0]), "rt") as fh:
        assert len(fh.readline().rstrip("\n").split("_")) == 13


def test_pack_small_files_round_trip(spark):
    src = tempfile.mkdtemp(prefix="small-")
    for i in range(25):
        with open(os.path.join(src, f"f{i}.txt"), "w") as fh:
            fh.write(f"file {i}\n")
    packed = files.pack_small_files(spark, src, os.path.join(tempfile.mkdtemp(prefix="packed-"), "out"))
    got = {os.path.basename(r.path): bytes(r.content).decode() for r in packed.collect()}
    assert got == {f"f{i}.txt": f"file {i}\n" for i in range(25)}


def test_als_tune_laws(spark, sf0001):
    rows = recommend.als_tune(spark, sf0001).collect()
    assert len(rows) == 12 and sum(r.best for r in rows) == 1
    assert all(r.rmse is not None and math.isfinite(r.rmse) and r.rmse >= 0 for r in rows)
    best = [r for r in rows if r.best][0]
    assert best.rmse == min(r.rmse for r in rows)
    again = {(r.rank, r.reg): r.rmse for r in recommend.als_tune(spark, sf0001).collect()}
    assert again == {(r.rank, r.reg): r.rmse for r in rows}
