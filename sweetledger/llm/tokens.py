"""Token ids of many texts at once, for tokenizers that drop white space.

Such a tokenizer gives a word the same ids wherever it stands. Each distinct word is therefore
encoded once, apart from the punctuation mark that may close it, and texts are put together
from their words' ids. Words are looked up by a hash and then compared byte by byte. The
tokenizer travels to the tasks with the job, so only the machine that starts the job needs its
file.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweetledger.llm.shared import releasing
from sweetledger.llm.spans import Spans
from sweetledger.llm.textarrays import LOWER, Words, pieces, split_words, spread, text_bytes

WORD_TOKENIZER = "word_bpe_49k.json"
#: Distinct words that a process remembers.
MOST_WORDS = 3 << 20
MARKS = np.zeros(256, dtype=bool)
MARKS[[ord(c) for c in ".,;:!?"]] = True
#: Bytes without a printable Latin-1 character of their own are written as the letters from U+0100 on.
_UNPRINTABLE = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_UNPRINTABLE)}
_vocabularies: dict[int, Vocabulary] = {}


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition, by default the word tokenizer in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as file:
        return file.read()


@dataclass
class Vocabulary:
    """Words met so far, by hash: their bytes end to end, and their ids end to end."""

    definition: str
    hashes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    start: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    size: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))
    letters: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint8))
    spelled: np.ndarray = field(default_factory=lambda: np.zeros((2, 0), np.int64))  # each word's first byte, and its end

    def __post_init__(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(self.definition)
        # Latin letters alone may go straight to the model where nothing but their case and the
        # way bytes are written changes on the way.
        probes = ["a", "the", "abcdefghijklmnopqrstuvwxyz", "understanding", "xqzzjv", "élève", "ñandúß"]
        self.lowers = all(self._ids(w.upper()) == self._ids(w) for w in probes[:5])
        self.direct = all(self._ids(w) == [t.id for t in self.tokenizer.model.tokenize(_byte_letters(w))] for w in probes)
        self.parts = all(self._ids(w + "," + w) == self._ids(w) + self._ids(",") + self._ids(w) for w in probes)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each text closed by ``end``, and where each text starts."""
        raw, at = text_bytes(texts)
        if self.lowers and b"<|" not in raw.tobytes():  # special tokens are found before the case changes
            raw = LOWER[raw]
        words = split_words(raw, at)
        if self.parts:
            words = _without_closing_marks(words)
        spans = Spans(words.raw, words.start, words.end)
        hashes = spans.hashes()
        order = np.argsort(hashes)
        fresh = np.ones(len(order), bool)
        fresh[1:] = hashes[order][1:] != hashes[order][:-1]
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(fresh) - 1
        found = hashes[order][fresh]
        self._learn(found, words, order[fresh])
        at = np.searchsorted(self.hashes, found)[which]
        known, start, size = self.ids, self.start[at], self.size[at]
        for i in np.flatnonzero(~spans.same(np.arange(len(at)), at, Spans(self.letters, *self.spelled))).tolist():
            # Another word with the same hash is the one remembered.
            own = np.array(self._ids(words.raw[words.start[i] : words.end[i]].tobytes().decode()), np.uint32)
            start[i], size[i], known = len(known), len(own), np.concatenate([known, own])
        before = np.concatenate([[0], np.cumsum(size)])[words.first] + np.arange(len(words.first))
        ids = np.full(before[-1], end, np.uint32)
        place = np.ones(len(ids), bool)
        place[before[1:] - 1] = False
        ids[place] = known[spread(start, size)]
        return ids, before

    def _learn(self, found: np.ndarray, words: Words, example: np.ndarray) -> None:
        if len(self.hashes) > MOST_WORDS:
            self.hashes, self.start, self.size, self.ids = self.hashes[:0], self.start[:0], self.size[:0], self.ids[:0]
            self.letters, self.spelled = self.letters[:0], self.spelled[:, :0]
        at = np.searchsorted(self.hashes, found)
        new = self.hashes[np.minimum(at, len(self.hashes) - 1)] != found if len(self.hashes) else np.ones(len(found), bool)
        raw = words.raw.tobytes()
        spans = zip(words.start[example[new]].tolist(), words.end[example[new]].tolist(), strict=True)
        texts, model = [raw[a:b].decode() for a, b in spans], self.tokenizer.model.tokenize
        plain = [self.direct and t.isalpha() and t.islower() and max(t) <= "ÿ" for t in texts]
        others = iter(self.tokenizer.encode_batch_fast([t for t, p in zip(texts, plain, strict=True) if not p], add_special_tokens=False))
        encoded = [[x.id for x in model(_byte_letters(t))] if p else next(others).ids for t, p in zip(texts, plain, strict=True)]
        size = np.fromiter(map(len, encoded), np.int64, len(encoded))
        start = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter((i for e in encoded for i in e), np.uint32, int(size.sum()))])
        begin, length = words.start[example[new]], (words.end - words.start)[example[new]]
        first = len(self.letters) + np.cumsum(length) - length
        self.letters = np.concatenate([self.letters, words.raw[spread(begin, length)]])
        self.spelled = np.insert(self.spelled, at[new], np.stack([first, first + length]), axis=1)
        self.hashes, self.start, self.size = (
            np.insert(old, at[new], add) for old, add in ((self.hashes, found[new]), (self.start, start), (self.size, size))
        )


def _byte_letters(word: str) -> str:
    """A word's bytes as a byte-level tokenizer writes them, one letter for each."""
    return word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)


def _without_closing_marks(words: Words) -> Words:
    """The same words, but a mark that closes a word after a letter a-z is a word of its own."""
    last, before = words.raw[words.end - 1], words.raw[np.maximum(words.end - 2, 0)]
    closed = MARKS[last] & (before >= 97) & (before <= 122) & (words.end - words.start > 1)
    place = np.arange(len(closed)) + np.cumsum(closed) - closed
    start, end = (np.empty(len(closed) + int(closed.sum()), np.int64) for _ in range(2))
    start[place], end[place] = words.start, words.end - closed
    start[place[closed] + 1], end[place[closed] + 1] = words.end[closed] - 1, words.end[closed]
    return Words(words.raw, start, end, words.first + np.concatenate([[0], np.cumsum(closed)])[words.first])


def vocabulary(definition: str) -> Vocabulary:
    """This process's words for a tokenizer."""
    key = hash(definition)
    if key not in _vocabularies:
        _vocabularies[key] = Vocabulary(definition)
    return _vocabularies[key]


def per_text(ids: np.ndarray, before: np.ndarray) -> Iterator[bytes]:
    """Each text's ids as little-endian unsigned 32-bit integers."""
    raw = ids.astype("<u4").tobytes()
    return (raw[4 * a : 4 * b] for a, b in zip(before[:-1].tolist(), before[1:].tolist(), strict=True))


def encoded_ids(docs: DataFrame, end: int, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, n, ids) of each text of ``docs`` (doc_id, text), closed by ``end``.

    ids holds n unsigned integers, little-endian, of two bytes where that is enough and else of
    four (``unpacked``). Null texts count as empty.
    """
    definition = tokenizer_json(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 1 << 20):
                ids, at = vocabulary(definition).encode(part.column("text"), end)
                columns = [part.column("doc_id"), pa.array(np.diff(at)), pa.array(packed(ids, at), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(releasing(encode), "doc_id long, n long, ids binary")


def packed(ids: np.ndarray, before: np.ndarray) -> list[bytes]:
    """Each text's ids in as few bytes as the largest of them all allows."""
    kind, size = ("<u2", 2) if ids.max(initial=0) < 1 << 16 else ("<u4", 4)
    raw, at = ids.astype(kind).tobytes(), (before * size).tolist()
    return [raw[a:b] for a, b in zip(at, at[1:], strict=False)]


def unpacked(raw: bytes, n: int) -> np.ndarray:
    return np.frombuffer(raw, "<u2" if len(raw) == 2 * n else "<u4")
