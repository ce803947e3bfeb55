"""Ad click stream analytics: sliding counts per province, click floods,
blacklists, daily totals, click trends, rankings, relays and changelogs.

Clicks carry ``ts_ms`` (epoch milliseconds) and, for order-dependent jobs,
the table-order column ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.windows import floor_to, prior_max, sliding_counts

DEFAULT_SEQ_RANGE = 1 << 16


def utc_day(ts_ms: Column) -> Column:
    return F.to_date(F.timestamp_millis(ts_ms))


def ad_clicks_by_province(clicks: DataFrame, size_ms: int = 3_600_000, slide_ms: int = 5_000) -> DataFrame:
    """Clicks per province and sliding window; a click counts only in windows
    whose end is above the highest time of earlier clicks."""
    seen = prior_max(clicks, "seq", "ts_ms", "m").where(F.col("province").isNotNull())
    counts = sliding_counts(seen, ["province"], "ts_ms", size_ms, slide_ms, min_end="m", out="clicks")
    return counts.select(F.timestamp_millis("window_end").alias("window_end"), "province", "clicks")


def kth_row_per_group(df: DataFrame, keys: list[str], order: str, k: int,
                      range_rows: int = DEFAULT_SEQ_RANGE) -> DataFrame:
    """The row at position ``k`` (1-based, in ``order``) of every group that
    has at least ``k`` rows.

    Rows are counted per (group, range of ``order``); a running sum over the
    ranges (one row per range, so small) finds the single range holding the
    k-th row, and only that range is numbered row by row. A group with a
    third of all rows is therefore never sorted by one task.
    """
    ranged = df.withColumn("_rng", F.floor(F.col(order) / F.lit(range_rows)).cast("long"))
    per = ranged.groupBy(*keys, "_rng").agg(F.count(F.lit(1)).alias("_n"))
    cum = per.withColumn("_before", F.coalesce(F.sum("_n").over(
        Window.partitionBy(*keys).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    target = cum.where((F.col("_before") < k) & (F.col("_before") + F.col("_n") >= k)) \
        .select(*keys, "_rng", (F.lit(k) - F.col("_before")).alias("_need"))
    hit = ranged.join(target, [*keys, "_rng"], "inner")
    w = Window.partitionBy(*keys, "_rng").orderBy(order)
    return hit.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == F.col("_need")) \
        .drop("_rng", "_need", "_pos")


def click_flood_alerts(clicks: DataFrame, limit: int = 100) -> DataFrame:
    """One warning per (user, ad, UTC day) at the click that reaches ``limit``."""
    keyed = clicks.withColumn("day", utc_day(F.col("ts_ms")))
    hits = kth_row_per_group(keyed, ["user_id", "ad_id", "day"], "seq", limit)
    return hits.select("user_id", "ad_id", "day", "ts_ms")


def click_blacklist(clicks: DataFrame, limit: int = 30) -> DataFrame:
    """Users listed for good at the first click that brings one (ad, day) of
    theirs to ``limit`` clicks; later clicks of a listed user are dropped.

    Before a user is listed none of their clicks is dropped, so the listing
    click is the earliest limit-th click over the user's (ad, day) groups.
    """
    keyed = clicks.withColumn("day", utc_day(F.col("ts_ms")))
    hits = kth_row_per_group(keyed, ["user_id", "ad_id", "day"], "seq", limit)
    first = hits.groupBy("user_id").agg(F.min_by(F.struct("ad_id", "day", "ts_ms"), F.col("seq")).alias("r"))
    return first.select("user_id", "r.ad_id", "r.day", "r.ts_ms")


def blacklist_filter(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Drop clicks of listed users (anti-join on user id)."""
    return clicks.join(blacklist.select("user_id").distinct(), "user_id", "left_anti")


def daily_ad_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per UTC day, province, city and ad (NULLs form their own groups)."""
    return clicks.groupBy(utc_day(F.col("ts_ms")).alias("day"), "province", "city", "ad_id") \
        .agg(F.count(F.lit(1)).alias("clicks"))


def click_trend(clicks: DataFrame, bucket_ms: int = 10_000, span_ms: int = 60_000) -> DataFrame:
    """Clicks per bucket for every window end (a multiple of the bucket) whose
    trailing span holds the bucket. Buckets are counted once, then each is
    listed under the span/bucket window ends that include it."""
    per_bucket = clicks.groupBy(floor_to(F.col("ts_ms"), bucket_ms).alias("b")) \
        .agg(F.count(F.lit(1)).alias("clicks"))
    ends = F.sequence(F.col("b") + F.lit(bucket_ms), F.col("b") + F.lit(span_ms), F.lit(bucket_ms))
    return per_bucket.select(F.explode(ends).alias("e"), "b", "clicks") \
        .select(F.timestamp_millis("e").alias("window_end"), F.timestamp_millis("b").alias("bucket_start"),
                "clicks")


def click_trend_lists(trend: DataFrame) -> DataFrame:
    """Each window as a JSON list of ``{xtime, yval}`` pairs sorted by time."""
    pairs = F.sort_array(F.collect_list(F.struct(F.col("bucket_start").alias("t"), F.col("clicks"))))
    return trend.groupBy("window_end").agg(pairs.alias("p")).select(
        "window_end",
        F.to_json(F.transform("p", lambda x: F.struct(F.date_format(x["t"], "HH:mm:ss").alias("xtime"),
                                                      x["clicks"].alias("yval")))).alias("points"))


def top_ads_per_province(clicks: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most clicked ads per province (ties to the smaller ad id)."""
    counts = clicks.where(F.col("province").isNotNull()).groupBy("province", "ad_id") \
        .agg(F.count(F.lit(1)).alias("clicks"))
    w = Window.partitionBy("province").orderBy(F.col("clicks").desc(), F.col("ad_id").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n) \
        .select("province", F.col("rank").cast("int"), "ad_id", "clicks")


def ad_message_relay(clicks: DataFrame, delimiter: str = ",", stamp: bool = False) -> DataFrame:
    """Re-encode clicks as delimited messages (NULL province or city as an
    empty field); rows without a user are dropped. With ``stamp`` the send
    time is prefixed."""
    parts = [F.col("ts_ms").cast("string"), F.coalesce("province", F.lit("")), F.coalesce("city", F.lit("")),
             F.col("user_id").cast("string"), F.col("ad_id").cast("string")]
    if stamp:
        parts = [F.unix_millis(F.current_timestamp()).cast("string")] + parts
    return clicks.where(F.col("user_id").isNotNull()).select(F.concat_ws(delimiter, *parts).alias("value"))


def _numbers_1_to(counts: DataFrame, n: str, keys: list[str], chunk: int) -> DataFrame:
    """Rows ``keys, value`` for value = 1..n per row, generated in chunks of
    ``chunk`` numbers that are spread over tasks, so one huge n does not make
    one task produce all of its rows."""
    chunks = counts.where(F.col(n) > 0).select(
        *keys, n, F.explode(F.sequence(F.lit(0).cast("long"),
                                       F.floor((F.col(n) - 1) / F.lit(chunk)).cast("long"))).alias("_c"))
    spread = chunks.repartition(*[F.col(k) for k in keys], F.col("_c"))
    lo = F.col("_c") * F.lit(chunk) + F.lit(1)
    hi = F.least(F.col(n), (F.col("_c") + F.lit(1)) * F.lit(chunk))
    return spread.select(*keys, F.explode(F.sequence(lo, hi)).alias("value"))


def province_count_changelog(clicks: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """Retract/add changelog of running per-province counts: a group of n rows
    adds 1..n and retracts 1..n-1. Built from the final counts, so each group
    costs one aggregated row before the (chunked) expansion."""
    counts = clicks.groupBy("province").agg(F.count(F.lit(1)).alias("n"))
    adds = _numbers_1_to(counts, "n", ["province"], chunk) \
        .select(F.lit(True).alias("is_add"), "province", F.col("value").alias("clicks"))
    retracts = _numbers_1_to(counts.withColumn("n", F.col("n") - 1), "n", ["province"], chunk) \
        .select(F.lit(False).alias("is_add"), "province", F.col("value").alias("clicks"))
    return adds.unionByName(retracts)
