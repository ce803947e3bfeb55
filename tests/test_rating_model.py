"""Factorisation of ratings whose ids need more than 32 bits."""

import pytest
from pyspark.sql import functions as F

from eventlens.operators import recommend

FAR = 5_000_000_000


@pytest.fixture(scope="module")
def large(spark):
    rows = [(u + FAR, p - FAR, float((u * p) % 5 + 1), 0) for u in range(1, 13) for p in range(1, 9) if (u + p) % 4]
    return spark.createDataFrame(rows, "user_id long, product_id long, score double, ts long")


def test_tuning_takes_large_ids(large):
    tuned = recommend.als_tune(large, ranks=(2,), regs=(0.1,), iterations=2).collect()
    assert len(tuned) == 1 and tuned[0].rmse >= 0 and tuned[0].best


def test_factors_carry_large_ids(large):
    factors = {(r.kind, r.id) for r in recommend.factor_table(recommend.als_model(large)).collect()}
    assert factors == {("user", u + FAR) for u in range(1, 13)} | {("product", p - FAR) for p in range(1, 9)}


def test_error_covers_ratings_with_large_ids(large):
    fit = recommend.rating_rmse(recommend.als_model(large), large).first()
    assert fit.n == large.count() and fit.rmse < 1


def test_users_with_large_ids_get_products(large):
    found = recommend.user_recommendations(recommend.als_model(large)).collect()
    assert {r.user_id for r in found} == {u + FAR for u in range(1, 13)}
    assert {r.product_id for r in found} <= {p - FAR for p in range(1, 9)}


def test_similar_products_with_large_ids(large):
    found = recommend.factor_similarity(recommend.factor_table(recommend.als_model(large)), min_sim=-2.0).collect()
    ids = {p - FAR for p in range(1, 9)}
    assert {(r.product_id, r.other_id) for r in found} == {(a, b) for a in ids for b in ids if a != b}
