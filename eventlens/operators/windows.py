"""Event-time windows with the per-row watermark rule of an ordered stream.

A stream read in table order closes a window once a later-arriving row has a
time at or beyond the window's end: with M the highest time among earlier
rows, a row only counts in windows whose end is greater than M (optionally
plus an allowed lateness). These operators give that result on a table, in
a distributed way:

* ``prior_max`` computes M for every row without a single-partition window:
  rows are cut into contiguous ranges of table order, each range is scanned by
  one task, and a small table of per-range maxima supplies the carry-in.
* ``sliding_counts`` counts rows per key and sliding window without copying
  each row into every window it belongs to: a row adds +1 where its run of
  windows starts and -1 where it ends, the deltas are summed per key and
  position (map-side, so hot keys collapse early), and a running sum over the
  positions gives the count of every window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import materialize

DEFAULT_RANGE_ROWS = 1 << 17


def floor_to(x: Column, step: int) -> Column:
    """Largest multiple of ``step`` not above ``x`` (integer arithmetic)."""
    return x - F.pmod(x, F.lit(step))


def prior_max(df: DataFrame, order: str, value: str, out: str = "prior_max",
              range_rows: int = DEFAULT_RANGE_ROWS) -> DataFrame:
    """Add ``out`` = max of ``value`` over all rows strictly earlier in
    ``order`` (NULL for the first row). ``order`` is a row position."""
    rng = F.floor(F.col(order) / F.lit(range_rows)).cast("long")
    return keyed_prior_max(df, [], [F.col(order)], F.col(value), out, rng)


def keyed_prior_max(df: DataFrame, keys: list[str], order: list[Column], value: Column, out: str,
                    bucket: Column, inclusive: bool = False, fanout: int = 1024, _level: int = 0) -> DataFrame:
    """Add ``out`` = max of ``value`` over the rows of the same key that come
    before this one in ``order`` (and this one too when ``inclusive``).

    ``bucket`` must not decrease along ``order`` within a key (a time range or
    a range of row positions). Each (key, bucket) is one window partition, so
    a hot key is spread over many tasks; the maxima of earlier buckets are
    carried in from a per-bucket table, which is itself treated the same way
    (buckets of ``fanout`` buckets), so no step ever orders all buckets of a
    key in one task. With ``value`` a struct that starts with the order
    columns, the result is the whole previous row (a skew-safe ``lag``).
    """
    b, m, c, i = (f"_bkt{_level}", f"_bmax{_level}", f"_carry{_level}", f"_inner{_level}")
    ranged = df.withColumn(b, bucket)
    per = ranged.groupBy(*keys, b).agg(F.max(value).alias(m))
    numeric = ranged.schema[b].dataType.typeName() in ("long", "integer", "double", "decimal")
    if _level >= 1 or keys or not numeric:
        # With keys, a key's per-bucket table has one row per time range of
        # that key, which is small; only a global numeric range needs another
        # level (a struct bucket, such as (file, range), is few per batch).
        carry = per.select(*keys, b, F.max(m).over(
            Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)).alias(c))
    else:
        carry = keyed_prior_max(per, keys, [F.col(b)], F.col(m), c, F.floor(F.col(b) / F.lit(fanout)).cast("long"),
                                fanout=fanout, _level=_level + 1).drop(m)
    frame_end = 0 if inclusive else -1
    within = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    return ranged.withColumn(i, F.max(value).over(within)) \
        .join(carry, [*keys, b], "left") \
        .withColumn(out, F.greatest(F.col(c), F.col(i))) \
        .drop(b, i, c)


def running_total(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                  range_rows: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of the same key up to and
    including this one in ``order``.

    With ``range_rows`` the first order column (a row position) is cut into
    ranges so one hot key is summed by many tasks, each adding the carry-in of
    the ranges before it; without it each key is one window partition.
    """
    if range_rows is None:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(out, F.sum(value).over(w))
    first = order[0]
    ranged = df.withColumn("_rng", F.floor(F.col(first) / F.lit(range_rows)).cast("long"))
    per = ranged.groupBy(*keys, "_rng").agg(F.sum(value).alias("_rsum"))
    carry = per.select(*keys, "_rng", F.sum("_rsum").over(
        Window.partitionBy(*keys).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    w = Window.partitionBy(*keys, "_rng").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.withColumn("_inner", F.sum(value).over(w)).join(carry, [*keys, "_rng"], "left") \
        .withColumn(out, F.coalesce(F.col("_carry"), F.lit(0)) + F.col("_inner")) \
        .drop("_rng", "_inner", "_carry")


def window_start_bounds(t: Column, size: int, slide: int, min_end: Column | None = None
                        ) -> tuple[Column, Column]:
    """First and last window start (multiples of ``slide``) of the windows
    ``[s, s + size)`` that contain ``t`` and, when ``min_end`` is given, whose
    end is greater than ``min_end``. ``lo > hi`` means no window."""
    hi = floor_to(t, slide)
    lo = floor_to(t - F.lit(size), slide) + F.lit(slide)
    if min_end is not None:
        lo_cut = floor_to(min_end - F.lit(size), slide) + F.lit(slide)
        lo = F.when(min_end.isNull(), lo).otherwise(F.greatest(lo, lo_cut))
    return lo, hi


def sliding_counts(df: DataFrame, keys: list[str], t: str, size: int, slide: int,
                   min_end: str | None = None, out: str = "count") -> DataFrame:
    """Rows per key and window ``[start, start + size)``, start a multiple of
    ``slide``; a row counts only in windows whose end is above its
    ``min_end`` column (when given). Times are integers in one unit.

    Returns ``keys``, ``window_start``, ``window_end`` and ``out`` for every
    window with a positive count.
    """
    lo, hi = window_start_bounds(F.col(t), size, slide, F.col(min_end) if min_end else None)
    deltas = df.select(*keys, lo.alias("_lo"), hi.alias("_hi")).where(F.col("_lo") <= F.col("_hi")) \
        .select(*keys, F.explode(F.array(
            F.struct(F.col("_lo").alias("pos"), F.lit(1).alias("d")),
            F.struct((F.col("_hi") + F.lit(slide)).alias("pos"), F.lit(-1).alias("d")))).alias("x")) \
        .select(*keys, "x.pos", "x.d") \
        .groupBy(*keys, "pos").agg(F.sum("d").alias("d")).where(F.col("d") != 0)
    w = Window.partitionBy(*keys).orderBy("pos")
    segments = deltas.select(*keys, "pos",
                             F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cnt"),
                             F.lead("pos").over(w).alias("_next")) \
        .where(F.col("_cnt") > 0)
    starts = F.sequence(F.col("pos"), F.col("_next") - F.lit(slide), F.lit(slide))
    return segments.select(*keys, F.explode(starts).alias("window_start"), F.col("_cnt").alias(out)) \
        .withColumn("window_end", F.col("window_start") + F.lit(size))


def top_n_per_window(counts: DataFrame, window: str, item: str, count: str, n: int,
                     rank: str = "rank") -> DataFrame:
    """Rank items per window by count descending, then item ascending, and
    keep ranks 1 to ``n`` (Spark applies the limit per task before sorting)."""
    w = Window.partitionBy(window).orderBy(F.col(count).desc(), F.col(item).asc())
    return counts.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def keyed_running_sums(df: DataFrame, keys: list[str], order: list[Column], values: dict[str, Column],
                       bucket: Column) -> DataFrame:
    """Add running sums (rows frame, current row included) of each
    ``values[name]`` per key in ``order``. ``bucket`` must not decrease along
    ``order``; each (key, bucket) is one window partition and a small table of
    per-bucket totals carries the earlier buckets in, so a hot key is summed
    by many tasks."""
    ranged = df.withColumn("_bkt", bucket)
    per = ranged.groupBy(*keys, "_bkt").agg(*[F.sum(v).alias(f"_t_{n}") for n, v in values.items()])
    wb = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carry = per.select(*keys, "_bkt", *[F.sum(f"_t_{n}").over(wb).alias(f"_c_{n}") for n in values])
    wr = Window.partitionBy(*keys, "_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged
    for n, v in values.items():
        out = out.withColumn(f"_i_{n}", F.sum(v).over(wr))
    out = out.join(carry, [*keys, "_bkt"], "left")
    for n in values:
        out = out.withColumn(n, F.coalesce(F.col(f"_c_{n}"), F.lit(0)) + F.coalesce(F.col(f"_i_{n}"), F.lit(0)))
    return out.drop("_bkt", *[f"_i_{n}" for n in values], *[f"_c_{n}" for n in values])


def global_row_number(df: DataFrame, order: list[Column], out: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row in a total ``order`` (which
    must break all ties), without a single-partition window.

    Rows are range-partitioned and sorted per partition; each partition's row
    count gives a small offset table, and positions are offset plus the
    position inside the partition.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once: both reads below must see the same ranges.
    ranged = materialize(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                         .withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()))
    per = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = per.select("_pid", "_first", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return ranged.join(F.broadcast(offsets), "_pid") \
        .withColumn(out, F.col("_off") + F.col("_mid") - F.col("_first") + F.lit(1)) \
        .drop("_pid", "_mid", "_first", "_off")
