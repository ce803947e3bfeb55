"""Document operators against plain Python on small rows with odd cases."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from eventlens.llm import exact_dedup, licenses, mixing, near_dedup, packing, quality, sharding

SCHEMA = "doc_id long, text string, source string, hash string, size string"
WORDS = [f"w{i}" for i in range(400)]


def text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls, empty and long texts, ties and a hot source; two columns have names that operators use."""
    base = text(1, 300)
    texts = [None, "", " \t\n", "one two", "One  two", base, base, base.replace(" ", "\n"), base + " more", text(2, 9000),
             "Under the MIT License, under the mit license. CC BY-NC", "é" * 5000, "é" * 5000 + "x"]
    texts += [" ".join(w if i % 97 != k else "edited" for i, w in enumerate(base.split())) for k in range(8)]
    texts += [text(10 + i, 5 + 7 * i) for i in range(30)]
    rows = [(i, t, None if i % 11 == 0 else "hot" if i % 3 else f"s{i % 4}", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_pack_places_every_token_once(docs):
    encode = lambda: lambda texts: [np.frombuffer((t or "").encode(), np.uint8).astype("<u4").tobytes() for t in texts]
    rows = packing.pack(docs, encode, end_id=999, capacity=512).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, t in texts_of(docs).items():
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == [*t.encode(), 999]
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
    used = 0
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
        used += sum(p.length for p in pieces)
        assert sum(p.length for p in pieces) <= 512
    assert used > 0.97 * 512 * len(by_sequence)


def test_cut_wastes_little_of_each_share():
    for total in range(1, 9000, 7):
        pieces = packing.cut(total, 4096)
        assert sum(pieces) == total
        assert all(4096 // (4096 // p) - p <= 4096 // (4096 // p) / 64 + 1 for p in pieces if p > 64)


def test_shards_are_contiguous_and_even(docs, spark):
    rows = docs.selectExpr("doc_id", "octet_length(coalesce(text, '')) + 16L AS size", "1 AS slot")
    got = sorted(sharding.shard_by_size(rows, "doc_id", "size", 5).collect(), key=lambda r: r.doc_id)
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    sizes = defaultdict(list)
    for r in got:
        assert r.slot == len(sizes[r.shard])
        sizes[r.shard].append(r["size"])
    total, largest = sum(map(sum, sizes.values())), max(map(max, sizes.values()))
    assert all(abs(sum(s) - total / 5) <= largest for s in sizes.values())
    assert sharding.shard_by_size(rows.limit(0), "doc_id", "size").count() == 0


def test_mix_meets_targets(spark):
    rows = [(i, [None, "a", "b", "b", "b"][i % 5], 1 + i % 9, "x") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    got = mixing.mix_sources(docs).collect()
    assert sorted((r.doc_id, r.copies) for r in got) == sorted((r.doc_id, r.copies) for r in mixing.mix_sources(docs.repartition(7)).collect())
    sizes, taken, targets = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        targets[r.source] = r.target
        assert 0 <= r.copies <= 2
    left, open_, want = 1.5 * sum(sizes.values()), {"a": 3, "b": 1, None: 2}, {}
    while over := [s for s in open_ if left * open_[s] / sum(open_.values()) > 2 * sizes[s]]:
        for s in over:
            want[s] = 2 * sizes[s]
        left -= sum(want[s] for s in over)
        open_ = {s: w for s, w in open_.items() if s not in over}
    want |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 30 for s in want)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_exact_duplicates(docs):
    texts, groups = texts_of(docs), defaultdict(list)
    for i, t in texts.items():
        groups[re.sub("[\x20\x09-\x0D]", "", t)].append(i)
    want = {}
    for plain, ids in groups.items():
        best = min(ids, key=lambda i: (-len(texts[i]), i))
        want |= {i: (best, len(ids), i == best, hashlib.sha256(plain.encode()).hexdigest()) for i in ids}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == want
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_find_every_link(docs):
    sets = {}
    for i, t in texts_of(docs).items():
        words = t.lower().encode().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    label = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = min(label[i], label[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_distinct, corpus_pipeline.keep_dissimilar])
def test_one_row_of_each_text_stays_whatever_the_ids(spark, stage):
    a, b, c, d = (text(50 + i, 60) for i in range(4))
    # Repeated rows, an id on two texts of which one is a copy, and null ids.
    rows = [(7, a), (7, a), (3, b), (5, b), (5, c), (None, d), (None, d), (9, None)]
    got = stage(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "").collect()
    assert Counter(map(tuple, got)) == Counter([(7, a), (3, b), (5, c), (None, d), (9, None)])
    got = stage(spark, spark.createDataFrame([(4, a), (2, a), (3, b)], "doc_id long, text string"), "").collect()
    assert Counter(map(tuple, got)) == Counter([(2, a), (3, b)])


def test_license_in_a_row_without_id(spark):
    rows = [(None, "under the MIT license"), (None, "nothing"), (1, "under the MIT license")]
    got = licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.n_base, r.labels) for r in got) == Counter([(None, 1, "mit"), (None, 0, ""), (1, 1, "mit")])


def test_license_phrases_and_changed_notices(docs, spark):
    got = {r.doc_id: r for r in licenses.license_scan(docs).collect()}
    r = got[10]
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.score) == (11, 3, 0, 8, "cc-by-nc,mit", 1.0)
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].labels, got[0].score) == (0, 0, None, "", 0.0)
    notice = licenses.NOTICES[2][1].replace(" with or ", " whether with or ")
    one = licenses.license_scan(spark.createDataFrame([(1, f"x y {notice} z")], "doc_id long, text string")).first()
    assert (one.labels, one.base_labels) == ("bsd", "") and 0.5 <= one.score < 1


def test_quality_on_unseen_rows(spark):
    rows = [(i, text(i, 40) + (" ###" if i % 4 == 0 else "") if i else None, int(i % 4 != 0), "x") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, score string")
    model = quality.train_quality(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "quality"))
    got = quality.quality_scores(docs, model, ["doc_id", "quality"]).where("doc_id >= 300").collect()
    assert sum((r.score >= 0.7) == bool(r.quality) for r in got) >= 97
    assert all(0 <= r.score <= 1 for r in got)


def test_quality_without_labelled_texts(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(9, 1), (1, None)], "doc_id long, quality int")
    for some in (docs, docs.limit(0)):
        model = quality.train_quality(some, labels)
        assert [r.score for r in quality.quality_scores(some, model).collect()] == [0.5] * some.count()
