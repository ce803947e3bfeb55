"""Login failure detection: bursts held at a timer, close pairs and streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.windows import keyed_prior_max

DAY = 86400


def _fails(logins: DataFrame) -> DataFrame:
    return logins.where((F.col("result") == "fail") & F.col("user_id").isNotNull() & F.col("ts").isNotNull())


def login_fail_burst(logins: DataFrame, more_than: int = 2, delay: int = 2) -> DataFrame:
    """Alerts at failure timers holding more than ``more_than`` failures.

    Every failure at ``ts`` sets a timer at ``ts + delay``; at each distinct
    timer the failures since the previous timer are counted and cleared. The
    timer that takes a failure at ``ts`` is the first timer at or after ``ts``,
    i.e. ``delay`` after the earliest failure time in ``[ts - delay, ts]``.
    Times are whole seconds, so that is found with ``delay + 1`` equi-join
    probes per distinct failure time; nothing is ordered per user.
    """
    fails = _fails(logins).groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    times = fails.select("user_id", F.col("ts").alias("cand"))
    probes = fails.select("user_id", "ts", "n",
                          F.explode(F.sequence(F.col("ts") - F.lit(delay), F.col("ts"))).alias("cand"))
    timer = probes.join(times, ["user_id", "cand"], "left_semi") \
        .groupBy("user_id", "ts", "n").agg((F.min("cand") + F.lit(delay)).alias("alert_ts"))
    return timer.groupBy("user_id", "alert_ts").agg(F.sum("n").alias("failures")) \
        .where(F.col("failures") > more_than)


def login_fail_pairs(logins: DataFrame, within: int = 2) -> DataFrame:
    """A failure less than ``within`` seconds after the user's previous one."""
    fails = _fails(logins)
    prev = keyed_prior_max(fails, ["user_id"], [F.col("ts"), F.col("seq")], F.struct("ts", "seq"), "_prev",
                           F.floor(F.col("ts") / F.lit(DAY)).cast("long"))
    return prev.where(F.col("_prev").isNotNull() & (F.col("ts") < F.col("_prev.ts") + within)) \
        .select("user_id", F.col("_prev.ts").alias("previous_ts"), F.col("ts").alias("fail_ts"))


def login_fail_streak(logins: DataFrame, times: int = 3, within: int = 5) -> DataFrame:
    """Every ``times`` consecutive rows of a user (successes included) that
    are all failures with last - first < ``within`` seconds. Overlapping runs
    each match.

    The previous row comes from a skew-safe keyed lag; rows further back are
    the previous row's previous rows, found by an equi-join on the row's
    identity (user, position), which spreads a busy user over all tasks."""
    rows = logins.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    prev = keyed_prior_max(rows, ["user_id"], [F.col("ts"), F.col("seq")], F.struct("ts", "seq", "result"), "_p",
                           F.floor(F.col("ts") / F.lit(DAY)).cast("long"))
    links = prev.select("user_id", "seq", "ts", "result", F.col("_p.seq").alias("p_seq"),
                        F.col("_p.ts").alias("p_ts"), F.col("_p.result").alias("p_result"))
    chain = links.select("user_id", "seq", F.col("ts").alias("t0"), F.col("result").alias("r0"),
                         F.col("p_seq").alias("s1"), F.col("p_ts").alias("t1"), F.col("p_result").alias("r1")) \
        .where((F.col("r0") == "fail") & (F.col("r1") == "fail"))
    for k in range(2, times):
        step = links.select("user_id", F.col("seq").alias(f"s{k - 1}"), F.col("p_seq").alias(f"s{k}"),
                            F.col("p_ts").alias(f"t{k}"), F.col("p_result").alias(f"r{k}"))
        chain = chain.join(step, ["user_id", f"s{k - 1}"], "inner").where(F.col(f"r{k}") == "fail")
    matched = chain.where(F.col("t0") - F.col(f"t{times - 1}") < within)
    names = ["first_ts", "second_ts", "third_ts"]
    picks = [F.col(f"t{k}") for k in range(times - 1, -1, -1)]
    return matched.select("user_id", *[p.alias(names[i] if i < len(names) else f"ts_{i + 1}")
                                       for i, p in enumerate(picks)])
