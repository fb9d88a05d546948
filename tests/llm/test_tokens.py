"""Token ids word by word against the tokenizer on whole texts."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sweetledger.llm.spans import Spans
from sweetledger.llm.tokens import Vocabulary, packed, tokenizer_json, unpacked

LONG = "ab" * 512
TEXTS = [None, "", "one two, two one.", "One TWO é É", f"{LONG} {LONG[::-1]} {LONG}x {LONG}", "a\tb\n\nc", "two", "€" * 40 + " " + "€" * 39]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokenizer_json())


def check(tokenizer, vocabulary, texts):
    ids, before = vocabulary.encode(pa.array(texts, pa.string()), 1)
    assert len(before) == len(texts) + 1
    for text, a, b in zip(texts, before, before[1:], strict=False):
        assert ids[a:b].tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_texts_get_the_tokenizers_ids(tokenizer):
    vocabulary = Vocabulary(tokenizer_json())
    for texts in (TEXTS, TEXTS[::-1], [], [None], [f"w{i} w{i}" for i in range(500)]):
        check(tokenizer, vocabulary, texts)


def test_words_with_one_hash_keep_their_own_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(Spans, "hashes", lambda self, seed=0: (self.length % 2).astype(np.uint64))
    vocabulary = Vocabulary(tokenizer_json())
    check(tokenizer, vocabulary, TEXTS)
    check(tokenizer, vocabulary, ["three four five", "two one"])


def test_ids_are_packed_in_the_width_they_need():
    for ids in ([1, 2, 3], [1, 70000, 3], []):
        before = np.array([0, len(ids) // 2, len(ids)])
        rows = packed(np.array(ids, np.uint32), before)
        assert [i for raw, n in zip(rows, np.diff(before).tolist(), strict=True) for i in unpacked(raw, n)] == ids
