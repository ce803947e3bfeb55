"""Visitor streams, replayed with restarts, against counting row by row."""

import os

import pytest

from eventlens.plans import behavior


def test_late_row_joins_two_sessions(spark, tmp_path):
    from eventlens.streaming import visitors
    schema = "user_id long, item_id long, category_id int, behavior string, ts long"
    src, out, checkpoint = (os.path.join(tmp_path, x) for x in ("src", "out", "checkpoint"))
    for times in ([1000, 1008], [1004, 1100], [4_000_000_000]):
        spark.createDataFrame([(1, 1, 1, "pv", t) for t in times], schema).coalesce(1).write.mode("append").parquet(src)
        visitors.session_counts(spark, src, out, checkpoint, gap_ms=5000).awaitTermination()
    got = {(int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.events) for r in spark.read.parquet(out).collect()}
    assert got == {(1000, 1013, 3), (1100, 1105, 1)}


@pytest.fixture
def many_files(spark):
    """Small tables are written in several files, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
