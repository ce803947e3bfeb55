"""Range-partitioned running computations against plain Python."""

import random

from pyspark.sql import functions as F
from eventlens.operators.windows import (global_row_number, keyed_prior_max, keyed_running_sums, prior_max,
                                         sliding_counts)


def test_prior_max_matches_python(spark):
    rnd = random.Random(1)
    rows = [(i, rnd.randint(0, 50)) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, v long")
    got = {r.seq: r.m for r in prior_max(df, "seq", "v", "m", range_rows=17).collect()}
    best = None
    for seq, v in rows:
        assert got[seq] == best
        best = v if best is None else max(best, v)


def test_keyed_prior_max_is_a_lag(spark):
    rnd = random.Random(2)
    rows = [(rnd.randint(1, 3), i, rnd.randint(0, 9)) for i in range(200)]
    df = spark.createDataFrame(rows, "k long, seq long, v long")
    out = keyed_prior_max(df, ["k"], [F.col("seq")], F.struct("seq", "v"), "prev", F.floor(F.col("seq") / 13),
                          fanout=3)
    got = {r.seq: (r.prev.v if r.prev else None) for r in out.collect()}
    last = {}
    for k, seq, v in rows:
        assert got[seq] == last.get(k)
        last[k] = v


def test_keyed_running_sums(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(1, 2), i, rnd.randint(-5, 5)) for i in range(150)]
    df = spark.createDataFrame(rows, "k long, seq long, v long")
    out = keyed_running_sums(df, ["k"], [F.col("seq")], {"s": F.col("v")}, F.floor(F.col("seq") / 7))
    got = {r.seq: r.s for r in out.collect()}
    run = {}
    for k, seq, v in rows:
        run[k] = run.get(k, 0) + v
        assert got[seq] == run[k]


def test_sliding_counts_match_copying(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice("ab"), rnd.randint(0, 200), rnd.choice([None, rnd.randint(0, 200)])) for _ in range(120)]
    df = spark.createDataFrame(rows, "k string, t long, m long")
    got = {(r.k, r.window_start): r["count"] for r in sliding_counts(df, ["k"], "t", 30, 5, min_end="m").collect()}
    want = {}
    for k, t, m in rows:
        for s in range(t - t % 5 - 25, t - t % 5 + 1, 5):
            if s <= t < s + 30 and (m is None or s + 30 > m):
                want[(k, s)] = want.get((k, s), 0) + 1
    assert got == want


def test_global_row_number(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("v"))
    got = sorted((r.rank, r.v) for r in global_row_number(df, [F.col("v").desc()], partitions=7).collect())
    assert got == [(i + 1, 499 - i) for i in range(500)]


def test_payments_without_a_payee_are_totalled(spark):
    from decimal import Decimal

    from eventlens.operators.sensors import running_payee_totals
    rows = [(1, None, 5, Decimal(2), 0), (2, 0, 6, Decimal(3), 1), (3, None, 90_000_000, None, 2), (4, None, 90_000_000, Decimal(4), 3)]
    tx = spark.createDataFrame(rows, "transaction_id long, payee_id long, event_time_ms long, payment_amount decimal(18,2), seq long")
    got = sorted((r.transaction_id, r.payee_id, r.running_count, r.running_amount) for r in running_payee_totals(tx).collect())
    assert got == [(1, None, 1, 2), (2, 0, 1, 3), (3, None, 2, 2), (4, None, 3, 6)]
