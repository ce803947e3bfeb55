"""Intermediate tables in the shared folder, for results that several steps read."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from eventlens.session import checkpoint_dir


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as compressed Parquet under ``spark.checkpoint.dir``
    and return it read back.

    Later steps then see one fixed version of the rows, whatever executor is
    lost, and read only the columns that they use.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_folder(spark, name: str) -> str:
    """A path of its own under the shared folder; nothing is created yet."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
