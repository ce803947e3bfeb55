"""Declared schemas of the input tables and a reader that keeps table order.

Stream-style jobs depend on arrival order ("table order"). Parquet gives every
row a stable position through the ``_metadata.row_index`` column, so the order
survives any split of the scan and any number of tasks; no single-partition
numbering is needed.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_HOST = "^([A-Za-z0-9+.-]+):/(//)?(?!/)"
SEQ = "seq"  # name of the table-order column added by ``read_table(ordered=True)``

SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "visit_actions": T.StructType([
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
    ]),
    "city_info": T.StructType([
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("area", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category_ids", T.StringType()),
        T.StructField("external_id", T.StringType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("tags", T.StringType()),
    ]),
    "access_lines": T.StructType([T.StructField("line", T.StringType())]),
    "ad_clicks": T.StructType([
        T.StructField("ts_ms", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
    ]),
    "logins": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "order_events": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "receipts": T.StructType([
        T.StructField("tx_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "transactions": T.StructType([
        T.StructField("transaction_id", T.LongType()),
        T.StructField("event_time_ms", T.LongType()),
        T.StructField("payee_id", T.LongType()),
        T.StructField("beneficiary_id", T.LongType()),
        T.StructField("payment_amount", T.DecimalType(18, 2)),
        T.StructField("payment_type", T.StringType()),
        T.StructField("ingestion_ms", T.LongType()),
    ]),
    "rule_updates": T.StructType([
        T.StructField("update_id", T.LongType()),
        T.StructField("arrival_ms", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "ratings": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]),
    "item_prices": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("ts", T.LongType()),
    ]),
    "traffic_lines": T.StructType([T.StructField("line", T.StringType())]),
    "app_log": T.StructType([T.StructField("line", T.StringType())]),
    "events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]),
    "documents": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]),
    "lineitem": T.StructType([
        T.StructField("l_orderkey", T.LongType()),
        T.StructField("l_partkey", T.LongType()),
        T.StructField("l_suppkey", T.LongType()),
        T.StructField("l_linenumber", T.IntegerType()),
        T.StructField("l_quantity", T.DoubleType()),
        T.StructField("l_extendedprice", T.DoubleType()),
        T.StructField("l_discount", T.DoubleType()),
        T.StructField("l_tax", T.DoubleType()),
        T.StructField("l_returnflag", T.StringType()),
        T.StructField("l_linestatus", T.StringType()),
        T.StructField("l_shipdate", T.TimestampNTZType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (a file or a folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def _spellings(path: str) -> set[str]:
    """``path`` with one and with three slashes after its scheme, where it names no host."""
    return {path, re.sub(NO_HOST, r"\1:/", path), re.sub(NO_HOST, r"\1:///", path)}


def _in_table_order(spark: SparkSession, df: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and each row's position in table order: file by file, then row by row.

    Several files are numbered in a small table that is joined by path, so the
    plan stays the same however many there are. Each gets a range of 2^40 positions.
    """
    files = sorted(df.inputFiles())
    row = F.col("_metadata.row_index")
    if len(files) <= 1:
        return df.select(*keep, row.alias(SEQ))
    numbered = [(path, i) for i, file in enumerate(files) for path in _spellings(file)]
    paths, numbers = zip(*numbered, strict=True)
    order = spark.createDataFrame(pa.table({"_file": pa.array(paths), "_number": pa.array(numbers, pa.int64())}))
    unknown = F.raise_error(F.concat(F.lit("no place in table order for a row of "), "_file")).cast("long")
    return df.select(*keep, F.col("_metadata.file_path").alias("_file"), row.alias("_row")).join(order, "_file", "left") \
        .select(*keep, (F.coalesce("_number", unknown) * F.lit(1 << 40) + F.col("_row")).alias(SEQ))


# Tables whose rows are long texts: per-row work is large for few bytes, so
# a scan with too few splits is worth a rebalance before the text is split.
TEXT_TABLES = {"documents", "pages", "conversations"}


def balanced(df: DataFrame, factor: int = 2) -> DataFrame:
    """Spread rows over at least ``factor`` x the cluster's parallelism when
    the scan produced fewer splits (a file with few row groups). On large
    inputs the scan already has enough splits and nothing changes."""
    target = df.sparkSession.sparkContext.defaultParallelism * factor
    if df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str,
               ordered: bool = False, columns: list[str] | None = None, balance: bool | None = None) -> DataFrame:
    """Read table ``name`` with its declared schema.

    ``ordered=True`` adds the long column ``seq`` giving the row's position in
    table order. ``columns`` prunes the scan to the listed columns. Text
    tables (and others when ``balance``) are rebalanced when the scan has too
    few splits (``balanced``).
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    if columns is not None:
        keep = list(columns)
    else:
        keep = [c for c in df.columns]
    out = _in_table_order(spark, df, keep) if ordered else df.select(*keep)
    if balance or (balance is None and name in TEXT_TABLES):
        out = balanced(out)
    return out
