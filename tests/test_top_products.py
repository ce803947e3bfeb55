"""Pruned search for the best products against scoring every pair."""

import numpy as np
import pytest

from eventlens.operators.top_products import top_products


@pytest.mark.parametrize("block", [300, 100_000])
def test_best_products_equal_scoring_all(spark, block):
    random = np.random.default_rng(5)
    # Few products have long vectors, as few are popular; some are equal, and one is zero.
    products = random.normal(size=(3000, 6)) * random.pareto(2, size=(3000, 1))
    products[100:110], products[7] = products[5], 0
    users = random.normal(size=(200, 6))
    users[3] = 0
    users[4] = -np.abs(users[4])
    frame = lambda rows, name: spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], f"{name} long, factors array<double>")
    got = top_products(frame(users, "user_id").repartition(3), frame(products, "product_id").repartition(3), 10, block).collect()
    want = []
    for u, factors in enumerate(users):
        scores = np.zeros(len(products))
        for d in range(6):
            scores += factors[d] * products[:, d]
        best = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if scores[i] > 0][:10]
        want += [(u, n + 1, int(i), float(scores[i])) for n, i in enumerate(best)]
    assert sorted(tuple(r)[:4] for r in got) == want
    assert sum({r.user_id: r.scored for r in got}.values()) < 0.35 * len(users) * len(products)


def test_no_products(spark):
    users = spark.createDataFrame([(1, [1.0])], "user_id long, factors array<double>")
    assert top_products(users, spark.createDataFrame([], "product_id long, factors array<double>")).count() == 0
