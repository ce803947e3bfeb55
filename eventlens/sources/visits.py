"""Ingestion of the raw site visit log into a typed table plus a reject output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.lists import list_has_bad_item, strict_id_list

VISIT_TEXT_SCHEMA = T.StructType([
    T.StructField("action_date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
    T.StructField("city_id", T.LongType()),
])

_LISTS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]


def read_visit_text(spark, path: str, sep: str = "_") -> DataFrame:
    """Read the delimited visit log (one action per line) with its declared schema."""
    return spark.read.schema(VISIT_TEXT_SCHEMA).option("sep", sep).option("header", "false") \
        .option("mode", "PERMISSIVE").csv(path)


def ingest_visit_actions(visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(clean, rejects)`` for a raw visit log.

    ``clean`` has typed dates and times, NULL for the absent markers and id
    lists as ``array<bigint>``; ``rejects`` keeps the raw row with a ``reason``
    when its date, time or an id list item does not parse.
    """
    date = F.try_to_date(F.col("action_date"), "yyyy-MM-dd")
    time = F.try_to_timestamp(F.col("action_time"), F.lit("yyyy-MM-dd HH:mm:ss"))
    reason = F.when(date.isNull(), F.lit("bad action_date")) \
        .when(time.isNull(), F.lit("bad action_time"))
    for col in _LISTS:
        reason = reason.when(list_has_bad_item(F.col(col)), F.lit(f"bad {col}"))
    checked = visits.withColumn("_reason", reason)
    rejects = checked.where(F.col("_reason").isNotNull()) \
        .select(*visits.columns, F.col("_reason").alias("reason"))

    def absent_id(col: str):
        return F.when(F.col(col) == -1, F.lit(None).cast("long")).otherwise(F.col(col))

    keyword = F.when(F.col("search_keyword") == "null", F.lit(None).cast("string")) \
        .otherwise(F.col("search_keyword"))
    lists = {c: strict_id_list(F.col(c)) for c in _LISTS}
    action_type = F.when(keyword.isNotNull(), "search") \
        .when(absent_id("click_category_id").isNotNull(), "click") \
        .when(lists["order_category_ids"].isNotNull(), "order") \
        .when(lists["pay_category_ids"].isNotNull(), "pay")
    clean = checked.where(F.col("_reason").isNull()).select(
        date.alias("action_date"), "user_id", "session_id", "page_id",
        time.alias("action_time"), action_type.alias("action_type"), keyword.alias("search_keyword"),
        absent_id("click_category_id").alias("click_category_id"),
        absent_id("click_product_id").alias("click_product_id"),
        *[lists[c].alias(c) for c in _LISTS], "city_id")
    return clean, rejects


def write_visit_table(clean: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the clean log as Parquet partitioned by ``action_date``.

    ``overwrite`` replaces only the dates present in ``clean`` (dynamic
    partition overwrite); ``append`` adds rows.
    """
    clean.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    clean.write.mode(mode).partitionBy("action_date").parquet(path)
