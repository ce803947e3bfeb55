"""Relational building blocks, user-function surface and extra sources on
small rows built here."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlens.functions import udfs
from eventlens.operators import recommend
from eventlens.sources import files


def test_user_function_surface(spark):
    users = spark.createDataFrame([("a", 20, "x_yy"), ("b", 31, "zzz"), ("a", 40, None)],
                                  "name string, age long, words string")
    plus = udfs.scalar_udf(spark, "plus_one", lambda s: s + 1, "long")
    assert [r[0] for r in users.select(plus("age")).collect()] == [21, 32, 41]
    udfs.aggregate_udf(spark, "pandas_mean", udfs.pandas_mean)
    users.createOrReplaceTempView("users_for_udf")
    assert spark.sql("SELECT pandas_mean(age) FROM users_for_udf").first()[0] == 91 / 3
    udfs.register_word_lengths(spark)
    rows = spark.sql("SELECT w.word, w.length FROM users_for_udf, LATERAL split_words(words) w").collect()
    assert sorted(map(tuple, rows)) == [("x", 1), ("yy", 2), ("zzz", 3)]
    seen = []
    out = udfs.map_partitions(users.select("age"), lambda b, r: b.assign(age=b.age * r), "age long",
                              setup=lambda: 2, teardown=lambda r: seen.append(r))
    assert sorted(r.age for r in out.collect()) == [40, 62, 80]

    def span(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf.k.iloc[0]], "n": [len(pdf)]})

    ev = spark.createDataFrame([("a", 1), ("a", 2), ("a", 20)], "k string, s long") \
        .withColumn("ts", F.timestamp_seconds("s"))
    got = sorted(map(tuple, udfs.window_apply(ev, ["k"], "ts", "15 seconds", span, "k string, n long").collect()))
    assert got == [("a", 1), ("a", 2)]


def test_extra_sources(spark):
    base = tempfile.mkdtemp(prefix="sources-")
    path = os.path.join(base, "t.csv")
    with open(path, "w") as fh:
        fh.write("1, x ,-1\n2,y,5\nbad,z,1\n")
    rows, rejects = files.read_delimited(spark, path, "id int, s string, n int", ",", {"n": -1})
    assert sorted(map(tuple, rows.collect())) == [(1, "x", None), (2, "y", 5)] and rejects.count() == 1
    nested = os.path.join(base, "n.txt")
    with open(nested, "w") as fh:
        fh.write("ann,bob_cid,xx:1_yy:2,main st_springfield\n")
    r = files.read_nested_delimited(spark, nested, [("name", "string"), ("friends", "array"), ("kids", "map"),
                                                    ("addr", "struct:street,city")]).first()
    assert r.friends == ["bob", "cid"] and r.kids == {"xx": 1, "yy": 2} and r.addr.city == "springfield"
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    files.write_documents(df, os.path.join(base, "docs"), "id")
    assert files.read_documents(spark, os.path.join(base, "docs"), "id long, v string").first().v == "a"
    files.write_columnar(df, os.path.join(base, "orc"), "orc", "error")
    files.write_columnar(df, os.path.join(base, "orc"), "orc", "append")
    files.write_columnar(df, os.path.join(base, "orc"), "orc", "ignore")
    assert files.sql_query(spark, f"SELECT count(*) FROM orc.`{base}/orc`").first()[0] == 2
    assert files.sql_query(spark, "SELECT v FROM t1", t1=df).first()[0] == "a"
    lines = spark.createDataFrame([("x product_rating_prefix:4|17|4.5|100",), ("noise",)], "line string")
    assert [tuple(r) for r in recommend.extract_ratings(lines).collect()] == [(4, 17, 4.5, 100)]


def test_equal_similarities_rank_by_id(spark):
    words = [f"w{i}" for i in range(9)]
    same = [(i, "|".join(words[i % 9:] + words[:i % 9])) for i in range(1, 25)]
    rarer = [(100 + i, "|".join([*words[:i], f"own{i}"])) for i in range(1, 9)]  # words of differing weight
    products = spark.createDataFrame(same + rarer, "product_id long, tags string").repartition(7)
    ranked = recommend.content_similarity(products, min_sim=0.999).orderBy("product_id", "rank").collect()
    for product, _ in same:
        assert [r.other_id for r in ranked if r.product_id == product] == [i for i, _ in same if i != product]


def test_json_lines_with_a_declared_schema(spark, tmp_path):
    (tmp_path / "rows.json").write_text('{"id": 1, "tags": ["a", "b"], "extra": true}\n{"id": "x", "tags": null}\n{"tags": []}\n')
    rows = files.read_json(spark, str(tmp_path), "id long, tags array<string>").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, ["a", "b"]), (None, None), (None, [])]
    assert files.read_json(spark, str(tmp_path)).columns == ["extra", "id", "tags"]


def test_every_partition_reaches_the_writer(spark, tmp_path):
    folder = str(tmp_path)

    def write(rows):
        ids = [r.id for r in rows]
        if ids:
            with open(os.path.join(folder, f"{ids[0]}.txt"), "x") as out:
                out.write(" ".join(map(str, ids)))

    files.foreach_partition_sink(spark.range(0, 100, 1, 4), write)
    written = [list(map(int, p.read_text().split())) for p in tmp_path.iterdir()]
    assert len(written) == 4
    assert sorted(i for ids in written for i in ids) == list(range(100))


def test_unknown_codec_is_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown codec"):
        files.write_delimited(spark.range(3), str(tmp_path / "out"), codec="zip")
    assert not (tmp_path / "out").exists()
