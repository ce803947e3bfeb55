"""Shop behaviour stream analytics: hot items, page views, visitors,
sessions, late-data routing and action patterns.

Rows carry ``ts`` in epoch seconds and, where arrival order matters, the
table-order column ``seq``. The stream rule is the one of an ordered stream
with a zero-delay watermark: a row only counts in windows whose end is above
the highest time seen before it (``prior_max``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.windows import (floor_to, keyed_prior_max, prior_max, sliding_counts,
                                         top_n_per_window)

DAY = 86400


def hot_items(behavior: DataFrame, size: int = 3600, slide: int = 300, n: int = 5) -> DataFrame:
    """Top ``n`` items by page views per sliding window, ranked by views
    descending then item id."""
    seen = prior_max(behavior, "seq", "ts", "m")
    views = seen.where(F.col("behavior") == "pv")
    counts = sliding_counts(views, ["item_id"], "ts", size, slide, min_end="m", out="views")
    ranked = top_n_per_window(counts, "window_end", "item_id", "views", n)
    return ranked.select(F.timestamp_seconds("window_end").alias("window_end"),
                         F.col("rank").cast("int"), "item_id", "views")


def _hourly_counted(behavior: DataFrame, size: int) -> DataFrame:
    seen = prior_max(behavior, "seq", "ts", "m")
    end = floor_to(F.col("ts"), size) + F.lit(size)
    return seen.where(F.col("behavior") == "pv").withColumn("end", end) \
        .where(F.col("m").isNull() | (F.col("end") > F.col("m")))


def page_views_hourly(behavior: DataFrame, size: int = 3600) -> DataFrame:
    """Counted page views per tumbling window."""
    return _hourly_counted(behavior, size).groupBy("end").agg(F.count(F.lit(1)).alias("views")) \
        .select(F.timestamp_seconds("end").alias("window_end"), "views")


def unique_visitors_hourly(behavior: DataFrame, size: int = 3600) -> DataFrame:
    """Exact distinct viewers per tumbling window (distinct (window, user)
    pairs first, so the count is a second, small aggregation)."""
    pairs = _hourly_counted(behavior, size).select("end", "user_id").distinct()
    return pairs.groupBy("end").agg(F.count(F.lit(1)).alias("visitors")) \
        .select(F.timestamp_seconds("end").alias("window_end"), "visitors")


def pv_uv_sliding(behavior: DataFrame, size: int = 5, slide: int = 1) -> DataFrame:
    """Page views and exact distinct viewers per sliding window."""
    seen = prior_max(behavior, "seq", "ts", "m").where(F.col("behavior") == "pv")
    lo = floor_to(F.col("ts") - F.lit(size), slide) + F.lit(slide)
    lo_cut = floor_to(F.col("m") - F.lit(size), slide) + F.lit(slide)
    lo = F.when(F.col("m").isNull(), lo).otherwise(F.greatest(lo, lo_cut))
    hi = floor_to(F.col("ts"), slide)
    starts = seen.where(lo <= hi).select("user_id", F.explode(F.sequence(lo, hi, F.lit(slide))).alias("start"))
    return starts.groupBy("start").agg(F.count(F.lit(1)).alias("pv"),
                                       F.count_distinct("user_id").alias("uv")) \
        .select(F.timestamp_seconds("start").alias("window_start"),
                F.timestamp_seconds(F.col("start") + F.lit(size)).alias("window_end"), "pv", "uv")


def session_counts(behavior: DataFrame, gap_ms: int = 500, bucket_seconds: int = DAY) -> DataFrame:
    """Events per user session; a session ends when the next row is ``gap_ms``
    or more after the previous one.

    Rows are first collapsed to distinct (user, second) with a count, then the
    previous distinct time of the user decides where sessions start. Both steps
    use per-(user, day) partitions with a carry-in, so a very active user is
    not processed by a single task.
    """
    per_ts = behavior.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()) \
        .groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    bucket = F.floor(F.col("ts") / F.lit(bucket_seconds)).cast("long")
    prev = keyed_prior_max(per_ts, ["user_id"], [F.col("ts")], F.col("ts"), "prev_ts", bucket)
    starts = prev.withColumn(
        "start", F.when(F.col("prev_ts").isNull() | ((F.col("ts") - F.col("prev_ts")) * 1000 >= gap_ms),
                        F.col("ts")))
    sess = keyed_prior_max(starts, ["user_id"], [F.col("ts")], F.col("start"), "session_ts", bucket,
                           inclusive=True)
    return sess.groupBy("user_id", "session_ts").agg(F.sum("n").alias("events"), F.max("ts").alias("last")) \
        .select("user_id", F.timestamp_seconds("session_ts").alias("session_start"),
                F.timestamp_millis(F.col("last") * 1000 + F.lit(gap_ms)).alias("session_end"),
                "events")


def late_data_routing(behavior: DataFrame, size: int = 3600, delay: int = 60,
                      lateness: int = 600) -> DataFrame:
    """Status of every row for its tumbling window: 'on_time', 'late' (its
    window is emitted again) or 'dropped' (for the late output)."""
    seen = prior_max(behavior, "seq", "ts", "m").withColumn("wm", F.col("m") - F.lit(delay))
    start = floor_to(F.col("ts"), size)
    end = start + F.lit(size)
    status = F.when(F.col("wm").isNull() | (end > F.col("wm")), "on_time") \
        .when(F.col("wm") < end + F.lit(lateness), "late").otherwise("dropped")
    return seen.select("user_id", "item_id", "behavior", "ts",
                       F.timestamp_seconds(start).alias("window_start"), status.alias("status"))


def behavior_totals(behavior: DataFrame) -> DataFrame:
    """Rows per behaviour type."""
    return behavior.groupBy("behavior").agg(F.count(F.lit(1)).alias("events"))


def item_action_counts(behavior: DataFrame) -> DataFrame:
    """Per item, the number of pv, cart, fav and buy rows. A plain grouped
    count: partial aggregation per task collapses the hot item before the
    shuffle, so its tenth of the rows costs one row per task."""
    return behavior.groupBy("item_id").agg(
        *[F.count_if(F.col("behavior") == b).alias(b) for b in ["pv", "cart", "fav", "buy"]])


def sample_behavior(behavior: DataFrame, fraction: float = 0.01, with_replacement: bool = False,
                    seed: int = 42) -> DataFrame:
    """Bernoulli (or Poisson, with replacement) sample of rows."""
    return behavior.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)


def dynamic_action_pattern(behavior: DataFrame, patterns: DataFrame,
                           bucket_seconds: int = DAY) -> DataFrame:
    """Rows whose previous action of the same user and own action equal the
    pattern announced last at or before the row's time.

    ``patterns`` has ``from_ts`` (NULL = from the start), ``previous`` and
    ``action``. The previous action comes from a skew-safe keyed ``lag``; the
    announcements become validity intervals and are joined by time range.
    """
    rows = behavior.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    bucket = F.floor(F.col("ts") / F.lit(bucket_seconds)).cast("long")
    prev = keyed_prior_max(rows, ["user_id"], [F.col("ts"), F.col("seq")],
                           F.struct("ts", "seq", "behavior"), "_prev", bucket)
    with_prev = prev.where(F.col("_prev").isNotNull()) \
        .select("user_id", "ts", F.col("_prev.behavior").alias("previous"), "behavior")
    valid = patterns.select(F.coalesce("from_ts", F.lit(-(1 << 62))).alias("vf"),
                            F.lead(F.coalesce("from_ts", F.lit(-(1 << 62))))
                            .over(Window.orderBy(F.coalesce("from_ts", F.lit(-(1 << 62)))))
                            .alias("vt"),
                            F.col("previous").alias("p_prev"), F.col("action").alias("p_act"))
    cond = (F.col("previous") == F.col("p_prev")) & (F.col("behavior") == F.col("p_act")) & \
        (F.col("ts") >= F.col("vf")) & (F.col("vt").isNull() | (F.col("ts") < F.col("vt")))
    return with_prev.join(F.broadcast(valid), cond, "inner").select("user_id", "ts", "previous", "behavior")


def channel_stats(events: DataFrame, size: int = DAY, slide: int = 5,
                  exclude: tuple[str, ...] = ("uninstall",)) -> DataFrame:
    """Rows per (channel, action) over sliding windows, without the excluded
    actions. ``events`` has ``channel``, ``action`` and ``ts`` (epoch s).
    Uses the delta/segment counting of ``sliding_counts``, so a one-day window
    sliding every five seconds never copies a row 17,280 times."""
    kept = events.where(~F.col("action").isin(list(exclude)))
    counts = sliding_counts(kept, ["channel", "action"], "ts", size, slide, out="count")
    return counts.select(F.timestamp_seconds("window_start").alias("window_start"),
                         F.timestamp_seconds("window_end").alias("window_end"), "channel", "action", "count")


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Per category, users with a view, with a cart action at or after their
    first view, and with a purchase at or after that cart action.

    Each step is an aggregate of its own rows only, so no task holds all the
    actions of a busy user."""
    who = ["category_id", "user_id"]

    def first(behavior: str, name: str) -> DataFrame:
        return events.where(F.col("behavior") == behavior).select(*who, F.col("ts").alias(name))

    def then(done: DataFrame, before: str, step: DataFrame, name: str) -> DataFrame:
        same = F.col("d.category_id").eqNullSafe(F.col("s.category_id")) & (F.col("d.user_id") == F.col("s.user_id"))
        return step.alias("s").join(done.alias("d"), same & (F.col(name) >= F.col(before))) \
            .groupBy("s.category_id", "s.user_id").agg(F.min(name).alias(name))

    viewed = first("pv", "viewed_at").groupBy(*who).agg(F.min("viewed_at").alias("viewed_at"))
    carted = then(viewed, "viewed_at", first("cart", "carted_at"), "carted_at")
    bought = then(carted, "carted_at", first("buy", "bought_at"), "bought_at")
    steps = [("viewers", viewed), ("carters", carted), ("buyers", bought)]
    reached = reduce(DataFrame.unionByName, [df.select("category_id", F.lit(name).alias("step")) for name, df in steps])
    return reached.groupBy("category_id").agg(*[F.count_if(F.col("step") == name).alias(name) for name, _ in steps])


def user_retention(events: DataFrame) -> DataFrame:
    """Users first seen on each UTC day, and how many of them are active on
    each day since. A user's rows shrink to one per active day first."""
    days = events.select("user_id", F.floor(F.col("ts") / 86_400).cast("int").alias("day")).distinct()
    since = days.withColumn("cohort", F.min("day").over(Window.partitionBy("user_id")))
    active = since.groupBy("cohort", (F.col("day") - F.col("cohort")).alias("day_no")) \
        .agg(F.count(F.lit(1)).alias("active_users"))
    # On its first day the whole cohort is active.
    size = F.max("active_users").over(Window.partitionBy("cohort"))
    return active.select(F.date_from_unix_date("cohort").alias("cohort_day"), "day_no", size.alias("cohort_users"),
                         "active_users")
