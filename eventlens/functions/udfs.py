"""Extension points for user functions: vectorised scalar, aggregate, table
and per-partition functions, and a per-window function. The library's own
operators use built-in expressions; these serve user logic that has none."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def scalar_udf(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series], return_type: str):
    """Register a vectorised (Arrow batch) scalar function for SQL and the
    DataFrame API; returns the callable column function."""
    udf = F.pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf


def aggregate_udf(spark: SparkSession, name: str, fn: Callable[[pd.Series], float], return_type: str = "double"):
    """Register a grouped-aggregate function (one value per group). Spark has
    no partial phase for it, so use it for logic built-ins cannot express."""
    udf = F.pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf


def pandas_mean(values: pd.Series) -> float:
    """Example aggregate: the mean of a column."""
    return float(values.mean())


def register_word_lengths(spark: SparkSession, name: str = "split_words", sep: str = "_"):
    """Register a table function that splits text at ``sep`` into rows of
    (word, length), usable in SQL with LATERAL."""
    from pyspark.sql.functions import udtf

    @udtf(returnType="word: string, length: int")
    class SplitWords:
        def eval(self, text: str):
            if text is None:
                return
            for word in text.split(sep):
                yield word, len(word)

    spark.udtf.register(name, SplitWords)
    return SplitWords


def map_partitions(df: DataFrame, fn: Callable[[pd.DataFrame, object], pd.DataFrame], schema: str,
                   setup: Callable[[], object] | None = None, teardown: Callable[[object], None] | None = None
                   ) -> DataFrame:
    """Apply ``fn(batch, resource)`` to Arrow batches of each partition, with
    a resource created once per partition by ``setup`` and released by
    ``teardown`` (connections, models)."""
    def run(batches):
        resource = setup() if setup else None
        try:
            for batch in batches:
                yield fn(batch, resource)
        finally:
            if teardown:
                teardown(resource)
    return df.mapInPandas(run, schema)


def window_apply(df: DataFrame, keys: list[str], ts: str, size: str, fn: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: str) -> DataFrame:
    """Run a user function over all rows of each (keys, tumbling window)
    group; the group frame carries ``window_start`` and ``window_end``."""
    w = F.window(ts, size)
    framed = df.withColumn("window_start", w.start).withColumn("window_end", w.end)
    return framed.groupBy(*keys, "window_start", "window_end").applyInPandas(fn, schema)


def lower_or_null(col: Column) -> Column:
    """Null-safe lower case as a built-in expression (what a simple scalar
    user function usually does)."""
    return F.lower(col)
