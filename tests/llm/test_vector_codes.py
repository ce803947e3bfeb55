"""Vector codes against a plain loop over all vectors, parts and entries."""

import math
from collections import defaultdict

import numpy as np
import pytest

from eventlens.llm import vector_codes


def plain_codes(vectors: dict[int, list[int]], parts: int, entries: int, rounds: int):
    cut = lambda v: [v[i:i + len(v) // parts] for i in range(0, len(v), len(v) // parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    books = [list(book) for book in zip(*(cut(vectors[i]) for i in sorted(vectors)[:entries]), strict=True)]
    for n in range(rounds + 1):
        codes = {i: [min(range(len(b)), key=lambda e: (distance(part, b[e]), e)) for part, b in zip(cut(v), books, strict=True)]
                 for i, v in vectors.items()}
        if n < rounds:
            near = defaultdict(list)
            for i, code in codes.items():
                for p, e in enumerate(code):
                    near[p, e].append(cut(vectors[i])[p])
            for (p, e), found in near.items():
                books[p][e] = [sum(c) // len(found) for c in zip(*found, strict=True)]
    return {i: ("".join(f"{e:02x}" for e in code), sum(distance(part, books[p][e]) for p, (part, e) in enumerate(zip(cut(vectors[i]), code, strict=True))))
            for i, code in codes.items()}, books


@pytest.mark.parametrize("n", [3, 400])
def test_codes_equal_a_plain_loop(spark, n):
    random = np.random.default_rng(n)
    vectors = {i: (random.normal(size=8) / 4 + i % 5).astype(np.float32).tolist() for i in range(n)}
    vectors |= {n + i: vectors[0] for i in range(100)}  # ties
    odd = [(9000, None), (9001, []), (9002, [1.0] * 7), (9003, [1.0] * 12), (9004, [None] * 8), (9005, [float("nan")] + [0.0] * 7), (9006, [float("-inf")] * 8)]
    rows = [(i, v, None if i % 7 == 0 else i % 3, "x") for i, v in [*vectors.items(), *odd]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(3)
    codes, books = vector_codes.compress(table, parts=4, entries=6)
    want, want_books = plain_codes({i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}, 4, 6, 2)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == want
    assert books.tolist() == want_books


def test_empty_and_very_large(spark):
    schema = "vec_id long, embedding array<double>, label int"
    assert vector_codes.compress(spark.createDataFrame([], schema))[0].count() == 0
    rows = [(1, [1e300] * 16, 0), (2, [-1e300] * 16, 0), (2, [-1e300] * 16, 0)]
    got = vector_codes.compress(spark.createDataFrame(rows, schema))[0].collect()
    assert sorted(r.vec_id for r in got) == [1, 2, 2] and all(r.error == 0 for r in got)
