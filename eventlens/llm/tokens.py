"""Token ids of whole texts, with each distinct word tokenized once per worker."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_WORDS = 200_000
BATCH_WORDS = 200
BATCH_TEXTS = 500
MARK = "\x01"
# Lower-case letters that the normalizer leaves alone, then ASCII punctuation.
SIMPLE = r"^([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]*)$"


class WordTokenizer:
    """Ids of a text from a word-level vocabulary file of ``tokenizers`` whose
    normalizer composes characters and lowers their case.

    No token of such a vocabulary spans white space, so the ids of a text are
    those of its white-space separated words in order. Words repeat, so their
    ids are kept. Most unseen words are letters with or without punctuation at
    their end. These two parts are words of their own to the model, and each
    ends in the only token that marks a word's end, so they are tokenized
    together and cut there. The others pass the whole tokenizer, with a control
    character between them to cut at. Each time ``CACHED_WORDS`` words are known,
    those not met again since the last time are forgotten, which bounds a
    worker's memory and changes no result.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self._whole = Tokenizer.from_file(path)
        mark = _encode(self._whole, MARK)
        if len(mark) != 1:
            raise ValueError(f"{path} has no single token for a control character")
        self._is_mark = np.arange(self._whole.get_vocab_size()) == mark[0]
        self._parts = Tokenizer(self._whole.model)  # shares the vocabulary's memory
        self._parts.normalizer = normalizers.Sequence([])
        self._parts.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(),
                                                             pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = self._parts.model.end_of_word_suffix
        self._is_end = np.zeros(self._whole.get_vocab_size(), bool)
        self._is_end[[i for token, i in self._whole.get_vocab().items() if token.endswith(suffix)]] = True
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        column = pa.array(words, pa.string())
        simple = pc.and_(pc.match_substring_regex(column, SIMPLE), pc.invert(pc.match_substring(column, "<|")))
        known = column.filter(simple)
        parts = pc.replace_substring_regex(known, SIMPLE, r"\1 \2")
        self._store(known, parts, self._parts, " ", self._is_end, 1)
        other = column.filter(pc.invert(simple))
        alone = pc.match_substring_regex(other, f"{MARK}|<\\|")
        rest = other.filter(pc.invert(alone))
        self._store(rest, rest, self._whole, f" {MARK} ", self._is_mark, 0)
        self._known.update((w, _encode(self._whole, w).tobytes()) for w in other.filter(alone).to_pylist())

    def _store(self, words: pa.Array, texts: pa.Array, model, between: str, cuts: np.ndarray, kept: int) -> None:
        """Tokenize many texts as one and cut the ids behind or before those in ``cuts``."""
        ends_each = 1 + kept * pc.invert(pc.ends_with(texts, " ")).to_numpy(zero_copy_only=False)
        for i in range(0, len(words), BATCH_WORDS):
            ids = _encode(model, _joined(texts[i:i + BATCH_WORDS], between) + between)
            ends = np.flatnonzero(cuts[ids])
            last = np.cumsum(ends_each[i:i + BATCH_WORDS])
            if len(ends) != last[-1]:
                raise ValueError("the vocabulary splits words in an unexpected way")
            ends, raw = ends[last - 1], ids.tobytes()
            starts = [0, *(4 * (ends[:-1] + 1)).tolist()]
            self._known.update(zip(_joined(words[i:i + BATCH_WORDS], " ").split(" "),
                                   [raw[a:b] for a, b in zip(starts, (4 * (ends + kept)).tolist(), strict=True)], strict=True))

    def encode_flat(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin (one more at the end)."""
        # The vocabulary is lower case; only its special strings are not.
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        # Texts that begin or end in white space, and empty ones, give empty words.
        distinct = _joined(words.dictionary, " ").split(" ") if len(words) else []
        if len(self._known) > CACHED_WORDS:
            self._older, self._known = self._known, {}
        self._known[""] = b""
        unseen = [w for w in distinct if w not in self._known]
        self._known.update((w, self._older[w]) for w in unseen if w in self._older)
        if unseen := [w for w in unseen if w not in self._older]:
            self._learn(unseen)
        ids = list(map(self._known.__getitem__, distinct))
        pool = np.frombuffer(b"".join(ids), "<u4")
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        codes = words.indices.to_numpy()
        lengths = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(ends[-1]) + np.repeat(starts[codes] - ends[:-1], lengths)
        return pool[at], ends[split.offsets.to_numpy() - split.offsets[0].as_py()]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        out = []
        for i in range(0, len(texts), BATCH_TEXTS):
            ids, ends = self.encode_flat(pa.array(texts[i:i + BATCH_TEXTS], pa.large_string()))
            raw, ends = ids.tobytes(), (4 * ends).tolist()
            out += [raw[a:b] for a, b in zip(ends, ends[1:])]
        return out


def _encode(model, text: str) -> np.ndarray:
    return np.array(model.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


def _joined(words: pa.Array, between: str) -> str:
    """The words as one string; much faster than an object for each."""
    words = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words.cast(pa.large_string()))
    return pc.binary_join(words, pa.scalar(between, pa.large_string()))[0].as_py()


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for ``path``; later tasks in it find it again."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]
