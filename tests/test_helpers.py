"""Smaller helpers: payment messages, trend lists, postings lines, salted
aggregation, hot-key lookups and text readers, on rows built here."""

import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from eventlens.operators import ads, text
from eventlens.sources import files, payments


def test_payment_messages_json_and_csv(spark):
    # Made-up payment messages in both wire formats, plus a broken line.
    lines = [json.dumps({"transactionId": 1, "eventTime": 1709251200000, "payeeId": 7, "beneficiaryId": 8,
                         "paymentAmount": 12.5, "paymentType": "CSH", "ingestionTimestamp": 1709251200100}),
             "2,2024-03-01 00:00:01,7,9,3.25,CRD,1709251201500",
             "broken,line"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = payments.parse_payment_lines(df).collect()
    assert got[0].transaction_id == 1 and got[0].payment_amount == Decimal("12.50")
    assert got[1].event_time_ms == 1709251201000 and got[1].payment_type == "CRD"
    assert got[2].transaction_id is None
    valid, rejects = payments.load_transactions(payments.parse_payment_lines(df))
    assert valid.count() == 2 and rejects.count() == 1


def test_click_trend_lists_sorted(spark):
    clicks = spark.createDataFrame([(1_000,), (12_000,), (12_500,), (65_000,)], "ts_ms long")
    trend = ads.click_trend(clicks)
    lists = {r.window_end.timestamp(): json.loads(r.points) for r in ads.click_trend_lists(trend).collect()}
    assert lists[60.0] == [{"xtime": "00:00:00", "yval": 1}, {"xtime": "00:00:10", "yval": 2}]
    assert all(p == sorted(p, key=lambda x: x["xtime"]) for p in lists.values())


def test_postings_lines_split_by_document_range(spark):
    idx = spark.createDataFrame([("w", 1, 2), ("w", 5, 1), ("w", 250, 3), ("x", 2, 1)],
                                "word string, doc_id long, occurrences long")
    lines = sorted(r.value for r in text.postings_lines(idx, docs_per_line=100).collect())
    assert lines == ["w\t1:2 5:1", "w\t250:3", "x\t2:1"]


def test_text_readers(spark):
    base = tempfile.mkdtemp(prefix="text-")
    with open(os.path.join(base, "a.txt"), "w") as fh:
        fh.write("k1 v one\n\nk2 v2\n")
    lines = files.read_text_lines(spark, base).collect()
    assert [r.line for r in lines] == ["k1 v one", "", "k2 v2"] and lines[0].file == "a.txt"
    kv = sorted((r.key, r.value) for r in files.read_key_value(spark, base).collect())
    assert kv == [("", None), ("k1", "v one"), ("k2", "v2")]
    whole = files.read_whole_files(spark, base).first()
    assert bytes(whole.content).decode() == "k1 v one\n\nk2 v2\n"
