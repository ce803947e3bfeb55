"""Per-key reading analytics: value jumps, rising trends, moving and count
windows, running extremes and running totals.

Readings are ordered per key by time, then id, then table order (``seq``).
Lag-like and running computations use per-(key, day) partitions with a
carry-in (``keyed_prior_max``, ``keyed_running_sums``) so one busy key does
not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.windows import keyed_prior_max, keyed_running_sums

DAY_US = 86_400_000_000


def day_bucket_ts(ts: Column) -> Column:
    """Day number of a timestamp column (for range partitioning)."""
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(DAY_US)).cast("long")


def readings(events: DataFrame, need_value: bool = True) -> DataFrame:
    """Rows usable as readings: user, time (and value) present."""
    cond = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    if need_value:
        cond = cond & F.col("value").isNotNull()
    return events.where(cond).withColumn("ts", F.col("ts").cast("timestamp"))


def value_jump_alerts(events: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Consecutive readings of a key that differ by at least ``threshold``."""
    r = readings(events)
    prev = keyed_prior_max(r, ["user_id"], [F.col("ts"), F.col("event_id"), F.col("seq")],
                           F.struct("ts", "event_id", "seq", "value"), "_prev", day_bucket_ts(F.col("ts")))
    return prev.where(F.col("_prev").isNotNull() & (F.abs(F.col("value") - F.col("_prev.value")) >= threshold)) \
        .select("user_id", "ts", F.col("_prev.value").alias("previous"), "value")


_EXACT = "decimal(38,10)"


def _numbered_sums(r: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Per user, the reading number and exact running sums of ``values`` in
    reading order, from per-(user, day) partitions with a carry-in."""
    order = [F.col("ts"), F.col("event_id"), F.col("seq")]
    return keyed_running_sums(r, ["user_id"], order, {"reading_no": F.lit(1).cast("long"), **values},
                              day_bucket_ts(F.col("ts")))


def _sums_before(numbered: DataFrame, back: int, names: list[str]) -> DataFrame:
    """The running sums ``back`` readings earlier, keyed for an equi-join on
    (user, reading number): every reading is looked up by its identity, so a
    busy user's rows are spread over all tasks."""
    return numbered.select("user_id", (F.col("reading_no") + F.lit(back)).alias("reading_no"),
                           *[F.col(n).alias(f"_prev_{n}") for n in names])


def moving_average(events: DataFrame, preceding: int = 2) -> DataFrame:
    """Count and mean (non-NULL values) over each row and the ``preceding``
    rows before it of the same key.

    Frame totals are differences of exact (decimal) running sums: the sums at
    the row minus the sums ``preceding + 1`` rows earlier."""
    r = readings(events, need_value=False)
    vals = {"_s": F.col("value").try_cast(_EXACT), "_c": F.col("value").isNotNull().cast("long")}
    numbered = _numbered_sums(r, vals)
    back = _sums_before(numbered, preceding + 1, ["_s", "_c"])
    joined = numbered.join(back, ["user_id", "reading_no"], "left")
    total = F.col("_s") - F.coalesce(F.col("_prev__s"), F.lit(0))
    count = F.col("_c") - F.coalesce(F.col("_prev__c"), F.lit(0))
    n = F.least(F.col("reading_no"), F.lit(preceding + 1)).cast("int")
    return joined.select("event_id", "user_id", "ts", n.alias("n"),
                         F.when(count > 0, (total / count).cast("double")).alias("mean_value"))


def count_window_means(events: DataFrame, size: int = 10, slide: int = 2) -> DataFrame:
    """At every ``slide``-th reading of a key, the mean of its last ``size``
    readings (fewer at the start), from exact running sums as in
    ``moving_average``."""
    r = readings(events)
    numbered = _numbered_sums(r, {"_s": F.col("value").try_cast(_EXACT)})
    due = numbered.where(F.col("reading_no") % slide == 0)
    back = _sums_before(numbered, size, ["_s"])
    joined = due.join(back, ["user_id", "reading_no"], "left")
    total = F.col("_s") - F.coalesce(F.col("_prev__s"), F.lit(0))
    n = F.least(F.col("reading_no"), F.lit(size))
    return joined.select("user_id", "reading_no", (total / n).cast("double").alias("mean_value"))


def running_best_reading(events: DataFrame, lowest: bool = False) -> DataFrame:
    """For each reading, the best (highest, or lowest) reading of its key so
    far as a whole row; on equal values the earliest wins."""
    r = readings(events).withColumn("_us", F.unix_micros("ts"))
    v = -F.col("value") if lowest else F.col("value")
    best = keyed_prior_max(r, ["user_id"], [F.col("ts"), F.col("event_id"), F.col("seq")],
                           F.struct(v.alias("v"), (-F.col("_us")).alias("t"), (-F.col("event_id")).alias("e"),
                                    (-F.col("seq")).alias("s"), F.col("event_id").alias("id"),
                                    F.col("ts").alias("ts"), F.col("value").alias("value")),
                           "_best", day_bucket_ts(F.col("ts")), inclusive=True)
    return best.select("event_id", "user_id", F.col("_best.id").alias("best_event_id"),
                       F.col("_best.ts").alias("best_ts"), F.col("_best.value").alias("best_value"))


def running_payee_totals(tx: DataFrame) -> DataFrame:
    """Running count and exact amount of each payee's payments, one row per
    payment, ordered by event time, id and table order. Payments without a
    payee count as those of one payee."""
    bucket = F.floor(F.col("event_time_ms") / F.lit(86_400_000)).cast("long")
    out = keyed_running_sums(
        tx.withColumns({"_named": F.col("payee_id").isNotNull(), "_payee": F.coalesce("payee_id", F.lit(0))}), ["_named", "_payee"],
        [F.col("event_time_ms"), F.col("transaction_id"), F.col("seq")],
        {"running_count": F.lit(1).cast("long"),
         "running_amount": F.coalesce(F.col("payment_amount"), F.lit(0).cast("decimal(18,2)"))},
        bucket)
    return out.select("transaction_id", "payee_id", "event_time_ms", "running_count",
                      F.col("running_amount").cast("decimal(38,2)").alias("running_amount"))


_TREND_SCAN_SCHEMA = "user_id bigint, chunk bigint, kind string, t bigint, value double, s_in bigint, s_out bigint"


def _trend_chunk_scan(duration_us: int):
    """Scan readings sorted by (user, chunk, position): the state is the armed
    timer (-1 when none); the previous reading's value comes with each row."""
    def scan(batches):
        import pandas as pd
        cols = ["user_id", "chunk", "kind", "t", "value", "s_in", "s_out"]
        current, s, s_in, last_v, last_flag = None, -1, -1, None, False

        def close(out):
            if current is not None:
                if last_flag and s >= 0:
                    out.append((current[0], current[1], "out", s, last_v, s_in, -1))
                out.append((current[0], current[1], "exit", -1, 0.0, s_in, s))

        for pdf in batches:
            out = []
            rows = zip(*[pdf[c].tolist() for c in ["user_id", "chunk", "s0", "t", "value", "prev_v", "last_chunk"]])
            for user, chunk, s0, t, v, prev_v, last_chunk in rows:
                if (user, chunk) != current:
                    close(out)
                    current, s, s_in, last_flag = (user, chunk), int(s0), int(s0), bool(last_chunk)
                if s >= 0 and t > s:
                    out.append((user, chunk, "out", s, prev_v, s_in, -1))
                    s = -1
                if prev_v is not None and prev_v == prev_v:
                    if v > prev_v and s < 0:
                        s = t + duration_us
                    elif v < prev_v:
                        s = -1
                last_v = v
            if out:
                yield pd.DataFrame(out, columns=cols).astype({"user_id": "int64", "chunk": "int64", "t": "int64",
                                                              "value": "float64", "s_in": "int64", "s_out": "int64"})
        out = []
        close(out)
        if out:
            yield pd.DataFrame(out, columns=cols).astype({"user_id": "int64", "chunk": "int64", "t": "int64",
                                                          "value": "float64", "s_in": "int64", "s_out": "int64"})
    return scan


def rising_trend_alerts(events: DataFrame, duration_s: float = 10.0, chunk_rows: int = 1 << 16) -> DataFrame:
    """Alerts when a key's reading keeps rising for ``duration_s`` without a
    fall: a rise arms a timer (unless armed), a fall disarms it, an equal
    reading does nothing; the timer fires before the first later reading or
    at the end, with the latest value.

    The previous reading comes from a skew-safe keyed lag; the only state the
    scan carries is the armed timer, so each key is cut into chunks scanned in
    parallel from a guessed "not armed" entry and re-scanned until
    neighbouring chunks agree (``operators.resets.chunked_scan``)."""
    from eventlens.operators.resets import chunked_scan
    from eventlens.session import materialize
    r = readings(events).withColumn("t", F.unix_micros("ts"))
    order = [F.col("t"), F.col("event_id"), F.col("seq")]
    day = day_bucket_ts(F.col("ts"))
    numbered = keyed_running_sums(r, ["user_id"], order, {"pos": F.lit(1).cast("long")}, day)
    with_prev = keyed_prior_max(numbered, ["user_id"], [F.col("pos")], F.struct("pos", "value"), "_p",
                                F.floor(F.col("pos") / F.lit(chunk_rows)).cast("long"))
    rows = with_prev.select("user_id", "pos", "t", "value", F.col("_p.value").alias("prev_v"),
                            F.floor((F.col("pos") - 1) / F.lit(chunk_rows)).cast("long").alias("chunk"))
    last = rows.groupBy("user_id").agg(F.max("chunk").alias("_last"))
    base = materialize(rows.join(last, "user_id").withColumn("last_chunk", F.col("chunk") == F.col("_last"))
                       .drop("_last"))
    entry = base.select("user_id", "chunk").distinct().withColumn("s0", F.lit(-1).cast("long"))
    out = chunked_scan(base, ["user_id"], "pos", entry, _trend_chunk_scan(int(duration_s * 1_000_000)),
                       _TREND_SCAN_SCHEMA)
    return out.select("user_id", F.timestamp_micros("t").alias("alert_time"), "value")
