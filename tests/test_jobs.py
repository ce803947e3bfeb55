"""Jobs started from the command line."""

import json
from collections import Counter
from datetime import UTC, datetime

from eventlens import jobs


def test_catalogue_and_ratings_are_stored(spark, sf0001, tmp_path):
    out = str(tmp_path / "shop")
    for _ in range(2):  # the second run replaces the tables of the first
        assert jobs.main(["load_catalog", "--input", sf0001, "--output", out]) == 0
    products = spark.read.parquet(f"{sf0001}/products.parquet")
    assert spark.read.parquet(f"{out}/products").count() == products.count() > 0
    given = spark.read.parquet(f"{sf0001}/ratings.parquet").select("user_id", "product_id", "score", "ts").collect()
    stored = spark.read.parquet(f"{out}/ratings").selectExpr("user_id", "product_id", "score", "date_format(ts, 'yyyy-MM-dd HH:mm:ss') AS ts")
    assert Counter(map(tuple, stored.collect())) \
        == Counter((r.user_id, r.product_id, r.score, f"{datetime.fromtimestamp(r.ts, UTC):%Y-%m-%d %H:%M:%S}") for r in given)


def test_appended_log_lines_are_counted_per_run(spark, sf0001, tmp_path, capsys):
    args = ["clean_access_log", "--input", sf0001, "--output", str(tmp_path / "log"), "--mode", "append"]
    counts = []
    for _ in range(2):
        jobs.main(args)
        counts.append(json.loads(capsys.readouterr().out.splitlines()[-1])["kept"])
    assert counts[0] == counts[1] > 0
    assert spark.read.text(args[4]).count() == sum(counts)
