"""Signatures may not part similar sets, whatever their size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from eventlens.llm import near_dedup


def _pair(rng, size, shared):
    """Two sorted sets of ``size`` hashes, ``shared`` of them in both."""
    values = rng.integers(0, 2 ** 64, 2 * size - shared, np.uint64)
    return np.sort(values[:size]), np.sort(np.concatenate((values[:shared], values[size:])))


def _agreeing(spark, pairs):
    sides = [pa.table({"n": pa.array([len(s) for s in side], pa.int64()), "signature": near_dedup._signatures(list(side))})
             for side in zip(*pairs, strict=True)]
    both = spark.createDataFrame(pa.table({"xn": sides[0]["n"], "x": sides[0]["signature"], "yn": sides[1]["n"], "y": sides[1]["signature"]}))
    return both.where(near_dedup._signatures_agree(F.col("xn"), F.col("x"), F.col("yn"), F.col("y"))).count()


def test_similar_sets_agree_and_others_do_not(spark):
    rng = np.random.default_rng(5)
    sizes = [7, 70, 256, 257, 511, 512, 513, 700, 1024, 1025, 5000]
    similar = [_pair(rng, n, -(-6 * n // 7)) for n in sizes for _ in range(40)]  # 6/7 of each set is 3/4 of the union
    assert _agreeing(spark, similar) == len(similar)
    assert _agreeing(spark, [_pair(rng, n, n // 3) for n in sizes for _ in range(40)]) == 0


def test_sets_just_below_the_limit_do_not_agree(spark):
    rng = np.random.default_rng(6)
    near_misses = [_pair(rng, n, round(0.81 * n)) for n in (390, 700) for _ in range(40)]  # 68 % of the union
    assert _agreeing(spark, near_misses) == 0
