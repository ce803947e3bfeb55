"""The word tokenizer's memory of words."""

import os

import pytest

from eventlens.llm import tokens


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_frequent_words_stay_known_when_others_are_forgotten(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 50)
    words = tokens.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    learnt, learn = [], words._learn
    monkeypatch.setattr(words, "_learn", lambda new: learnt.extend(new) or learn(new))
    texts = [f"the rare{i} word{i}! of" for i in range(400)]
    got = [words.encode([t])[0] for t in texts]
    assert got == [tokens._encode(words._whole, t).tobytes() for t in texts]
    assert learnt.count("the") == learnt.count("of") == 1
    assert len(words._known) + len(words._older) < 120
