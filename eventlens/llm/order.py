"""Sums and positions over all rows in one global order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.store import stored


def prefix_sums(df: DataFrame, order: list[Column], values: dict[str, Column]) -> DataFrame:
    """Add each of ``values`` summed over the rows before this one in ``order``
    (0 for the first), under its name.

    Rows are dealt out by ranges of ``order`` and stored once, so that every
    later step sees the same ranges. Each range is summed by a task of its own
    and starts from the totals of the ranges before it, one row per range. Rows
    that tie in ``order`` take any sequence among themselves.
    """
    names = list(values)
    ranged = stored(
        df.withColumns({f"_v_{n}": v for n, v in values.items()} | {f"_o_{i}": o for i, o in enumerate(order)})
        .repartitionByRange(*[F.col(f"_o_{i}") for i in range(len(order))]).withColumn("_range", F.spark_partition_id()),
        "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy("_range").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names]) \
        .select("_range", *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_t_{n}") for n in names])
    inside = Window.partitionBy("_range").orderBy(*[f"_o_{i}" for i in range(len(order))]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.withColumns({f"_w_{n}": F.coalesce(F.sum(f"_v_{n}").over(inside), F.lit(0)) for n in names})
    kept = [c for c in df.columns if c not in values]
    return sums.join(carried, "_range").select(*kept, *[(F.col(f"_t_{n}") + F.col(f"_w_{n}")).alias(n) for n in names])
