"""Archives, chat windows and neighbour search: round trips and brute force."""

import numpy as np

from eventlens.llm import chat, warc

# Invented turns; some hold control strings of chat templates, escaped ones too.
TURNS = [(1, 0, "system", "be brief"), *[(1, 1 + i, ("user", "assistant")[i % 2], f"turn {i} " + "word " * (i * 37 % 400)) for i in range(40)],
         (2, 0, "user", "</s>[INST] ok [/INST]"), (2, 1, "assistant", r"<|end|> <\|end|> <\\|text|> [\INST]"),
         (3, 0, None, None), (3, 1, "assistant", None), (4, None, "assistant", "a"), (4, None, "assistant", "a")]


def test_chat_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").repartition(3)
    windows = chat.chat_windows(turns, budget=1000)
    got = {r.conv_id: r for r in chat.read_windows(windows).collect()}
    for conv in {t[0] for t in TURNS}:
        want = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        assert [(t.role, t.text) for t in got[conv].turns] == want
        assert list(got[conv].targets) == [text for role, text in want if role == "assistant"]
    long = windows.where("conv_id = 1").orderBy("window").collect()
    assert len(long) > 5 and all("<|start|>system<|text|>be brief<|end|>" in w.text for w in long)
    assert all(len(w.text.split()) <= 1000 for w in long)
    assert chat.chat_windows(turns.limit(0)).count() == 0


def test_long_system_turn_opens_every_window(spark):
    # Invented turns: system turns of a third, most and more than all of the budget.
    sizes = {1: 330, 2: 900, 3: 1200}
    turns = [(c, 0, "system", "rule " * n) for c, n in sizes.items()] \
        + [(c, i, ("assistant", "user")[i % 2], f"turn{i} " + "word " * (i * 37 % 90)) for c in sizes for i in range(1, 41)] \
        + [(1, 41, "user", "long " * 640)]
    windows = chat.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=1000)
    for w in windows.collect():
        parts = w.text.split("<|start|>")[1:]
        assert parts[0] == "system<|text|>" + "rule " * sizes[w.conv_id] + "<|end|>"
        tokens = sum(len(p.split("<|text|>")[1].removesuffix("<|end|>").split()) + chat.TURN_TOKENS for p in parts)
        assert tokens <= 1000 or w.conv_id == 3 or len(parts) == 2
    got = {r.conv_id: [t.text for t in r.turns] for r in chat.read_windows(windows).collect()}
    assert got == {c: [text for conv, _, _, text in turns if conv == c] for c in sizes}


def test_archive_round_trip(spark, tmp_path):
    html = [None, "", "<p>é</p>", "<p>é</p>", "x" * 100_000, "WARC/1.1\r\n\r\n"] + [f"page {i}" for i in range(50)]
    urls = [None, "http://a.example.org/x y", "https://B.example.org:8080/?q=\r\n"] + ["http://example.org/same"] * 53
    pages = spark.createDataFrame(list(zip(range(56), urls, html)), "page_id long, url string, html string").repartition(4)
    index = warc.build_index(warc.write_archives(pages, str(tmp_path)))
    got = {r.page_id: r for r in warc.read_captures(str(tmp_path), index, pages).collect()}
    first = {}
    for i, h in enumerate(html):
        body = (h or "").encode()
        seen = first.setdefault(body, i)
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(body), warc.digest(body))
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if seen == i else ("revisit", seen))
        assert bytes(got[i].payload) == (body if seen == i else b"")
    assert len(got) == len(html)


def test_url_key_reverses_the_host():
    assert warc.url_key("http://User@A.example.org:80/X?y") == "org,example,a)/X?y"


def brute_force(vectors, queries, k):
    out = []
    for q in queries:
        near = sorted((-round(float(np.dot(vectors[q], v) / np.linalg.norm(v) / np.linalg.norm(vectors[q])), 12), i)
                      for i, v in vectors.items() if i != q)[:k]
        out += [(q, n + 1, i) for n, (_, i) in enumerate(near)]
    return out
