"""Tables in several files, and clauses that small tables rarely show."""

import os
import re

import pytest
from pyspark.sql import functions as F

from eventlens.operators.clickstream import page_conversion
from eventlens.operators.recommend import online_recommendations
from eventlens.operators.text import inverted_index
from eventlens.operators.windows import global_row_number
from eventlens.plans import behavior
from eventlens.sources.tables import _spellings, read_table


@pytest.fixture(scope="module")
def in_three_files(spark, sf0001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    rows = read_table(spark, sf0001, "user_behavior", ordered=True)
    n = rows.count()
    for i in range(3):
        part = rows.where(F.floor(F.col("seq") * 3 / n) == i).orderBy("seq").drop("seq").toPandas()
        os.makedirs(folder / "user_behavior.parquet", exist_ok=True)
        part.astype({"category_id": "Int32"}).to_parquet(folder / "user_behavior.parquet" / f"{i}.parquet", index=False)
    return str(folder)


@pytest.mark.parametrize("job", [behavior.hot_items, behavior.page_views_hourly, behavior.late_data_routing])
def test_same_result_from_three_files(spark, sf0001, in_three_files, job):
    one, three = job(spark, sf0001), job(spark, in_three_files)
    assert one.count() == three.count() > 0
    assert one.exceptAll(three).isEmpty()


def test_plan_does_not_grow_with_the_number_of_files(spark, tmp_path):
    def plan(files):
        folder = tmp_path / str(files)
        spark.range(900).repartitionByRange(files, "id").sortWithinPartitions("id").selectExpr("id AS user_id", "id AS ts") \
            .write.parquet(str(folder / "user_behavior.parquet"))
        rows = read_table(spark, str(folder), "user_behavior", ordered=True, columns=["user_id"])
        assert [r.user_id for r in rows.orderBy("seq").collect()] == list(range(900))
        return re.sub(r"#\d+L?", "", rows._jdf.queryExecution().optimizedPlan().toString())

    assert plan(3) == plan(90)


@pytest.mark.parametrize("path, other", [("file:/a/b", "file:///a/b"), ("file:///a/b", "file:/a/b"), ("hdfs://host/a", "hdfs://host/a")])
def test_paths_are_found_in_both_spellings(path, other):
    assert _spellings(path) == {path, other}


def test_ranks_count_every_row_once(spark):
    rows = spark.range(1_000_000).select(F.xxhash64("id").alias("score"), "id", F.lit("x").alias("name"))
    ranks = global_row_number(rows, [F.col("score"), F.col("id")]).select("rank", "name")
    got = ranks.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()
    assert tuple(got) == (1, 1_000_000, 1_000_000)


def test_rated_products_leave_room_for_other_candidates(spark):
    ratings = spark.createDataFrame([(1, 10, 5.0, 1, 0), (1, 11, 5.0, 2, 1)], "user_id long, product_id long, score double, ts long, seq long")
    sims = spark.createDataFrame([(11, 10, 0.9), (11, 12, 0.8), (12, 11, 0.8)], "product_id long, other_id long, score double")
    assert [r.product_id for r in online_recommendations(ratings, sims, candidates=1).collect()] == [12]


def test_blank_words_are_not_indexed(spark):
    docs = spark.createDataFrame([(1, "a \t b")], "doc_id long, text string")
    assert {r.word for r in inverted_index(docs).collect()} == {"a", "b"}
