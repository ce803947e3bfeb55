"""Token files against plain concatenation, read whole and in part."""

import io

import numpy as np
import pytest
import zstandard

from eventlens.llm import token_files


def letters():
    return lambda texts: [np.frombuffer((t or "").encode(), np.uint8).astype("<u4").tobytes() for t in texts]


def test_documents_come_back_in_order(spark, tmp_path):
    texts = [None, "", "é" * 900_000, *["word " * (i * 37 % 900) for i in range(700)]]
    rows = [((i * 7919) % len(texts), t, "x", 1) for i, t in enumerate(texts)] + [(None, "none", "x", 1), (5000, "b", "x", 1), (5000, "a", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string, frame int").repartition(5)
    index = token_files.write_tokens(docs, str(tmp_path), letters, end_id=999)
    got = sorted(token_files.read_tokens(str(tmp_path), index).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    want = sorted((-1 if i is None else i, [*(t or "").encode(), 999]) for i, t, _, _ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want

    some = token_files.read_tokens(str(tmp_path), index, spark.createDataFrame([(3,), (3,), (600,), (12345,)], "doc_id long"))
    assert sorted(map(tuple, some.collect())) == sorted(tuple(r) for r in got if r.doc_id in (3, 600))
    # Every file is plain zstandard to other tools.
    plain = b"".join(zstandard.ZstdDecompressor().stream_reader(p.read_bytes(), read_across_frames=True).read()
                     for p in sorted(tmp_path.glob("*.zst")))
    assert plain == b"".join(bytes(r.ids) for r in got)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.read_tokens(str(tmp_path), token_files.write_tokens(docs, str(tmp_path), letters, 2)).count() == 0


def test_damage_is_noticed():
    out = io.BytesIO()
    writer = token_files.FrameWriter(out)
    assert writer.add(b"abcd" * 3) == (0, 0) and writer.add(b"efgh") == (0, 12)
    writer.close()

    class File(io.BytesIO):
        size = lambda self: len(self.getvalue())
        read_at = lambda self, n, at: self.getvalue()[at:at + n]

    assert token_files.FrameReader(File(out.getvalue())).frame(0) == b"abcd" * 3 + b"efgh"
    raw = bytearray(out.getvalue())
    raw[12] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        token_files.FrameReader(File(bytes(raw))).frame(0)
