"""Payment and rule inputs of the fraud jobs: typed rows plus reject outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYMENT_TYPES = ["CSH", "CRD"]

# Wire format of a payment message (JSON field names, times in epoch ms).
PAYMENT_JSON_SCHEMA = T.StructType([
    T.StructField("transactionId", T.LongType()),
    T.StructField("eventTime", T.LongType()),
    T.StructField("payeeId", T.LongType()),
    T.StructField("beneficiaryId", T.LongType()),
    T.StructField("paymentAmount", T.DecimalType(18, 2)),
    T.StructField("paymentType", T.StringType()),
    T.StructField("ingestionTimestamp", T.LongType()),
])


def load_transactions(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed payments ``(valid, rejects)``: a payment needs an amount and a
    known payment type; times become millisecond UTC timestamps."""
    ok = F.col("payment_amount").isNotNull() & F.col("payment_type").isin(*PAYMENT_TYPES)
    ok = F.coalesce(ok, F.lit(False))
    valid = tx.where(ok).select(
        "transaction_id", F.timestamp_millis("event_time_ms").alias("event_time"), "payee_id",
        "beneficiary_id", "payment_amount", "payment_type",
        F.timestamp_millis("ingestion_ms").alias("ingestion_time"))
    rejects = tx.where(~ok).withColumn(
        "reason", F.when(F.col("payment_amount").isNull(), "missing amount").otherwise("unknown payment type"))
    return valid, rejects


def parse_payment_lines(lines: DataFrame) -> DataFrame:
    """Payment messages as JSON (when the line starts with '{') or as seven
    comma fields ``id,eventTime,payee,beneficiary,amount,type,ingestion``,
    where eventTime is ``yyyy-MM-dd HH:mm:ss`` UTC text; columns as in the
    ``transactions`` table. Lines that do not parse give NULL columns."""
    line = F.col("value")
    j = F.from_json(line, PAYMENT_JSON_SCHEMA)
    f = F.split(line, ",", -1)
    is_json = F.startswith(F.ltrim(line), F.lit("{"))
    csv_ok = ~is_json & (F.size(f) == 7)

    def pick(json_val, csv_val):
        return F.when(is_json, json_val).when(csv_ok, csv_val)

    csv_time = F.unix_millis(F.try_to_timestamp(F.get(f, 1), F.lit("yyyy-MM-dd HH:mm:ss")))
    return lines.select(
        pick(j["transactionId"], F.get(f, 0).try_cast("long")).alias("transaction_id"),
        pick(j["eventTime"], csv_time).alias("event_time_ms"),
        pick(j["payeeId"], F.get(f, 2).try_cast("long")).alias("payee_id"),
        pick(j["beneficiaryId"], F.get(f, 3).try_cast("long")).alias("beneficiary_id"),
        pick(j["paymentAmount"], F.get(f, 4).try_cast("decimal(18,2)")).alias("payment_amount"),
        pick(j["paymentType"], F.get(f, 5)).alias("payment_type"),
        pick(j["ingestionTimestamp"], F.get(f, 6).try_cast("long")).alias("ingestion_ms"),
    )
