"""The filter audit against plain Python, and its byte counts on odd texts."""

import re
from itertools import permutations

import numpy as np
import pyarrow as pa

from sweetledger.llm.audit import FILTERS, Limits, audit, text_counts
from sweetledger.llm.spans import Spans

LONG = "x" * 70
TEXTS = [None, "", " \t", "a b a b a", "A B C d", "price $5 & more", "é É ß Ünï", "a b a b a", "end", f"{LONG}y {LONG}z {LONG}y", "one two", "one two", "one two", "\n\nx", "w " * 3000]
LIMITS = Limits(words=3, distinct=50, capitals=20)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_one_pass_counts_what_patterns_count():
    for texts in (TEXTS, TEXTS[::-1], [], [None], ["a", "a"]):
        found = text_counts(pa.array(texts, pa.string()))
        assert found["words"].tolist() == [len(words(t)) for t in texts]
        assert found["distinct"].tolist() == [len(set(words(t))) for t in texts]
        assert found["capitals"].tolist() == [len(re.findall("[A-Z]", t or "")) for t in texts]
        assert found["symbols"].tolist() == [len(re.findall("[#$%&*|]", t or "")) for t in texts]
        assert found["characters"].tolist() == [len(t or "") for t in texts]


def test_equal_hashes_do_not_make_words_equal(monkeypatch):
    raw = np.frombuffer(b"one two one three two", np.uint8)
    spans = Spans(raw, np.array([0, 4, 8, 12, 18]), np.array([3, 7, 11, 17, 21]))
    monkeypatch.setattr(Spans, "hashes", lambda self, seed=0: np.zeros(len(self.start), np.uint64))
    assert spans.first_of_owner(np.zeros(5, int)).sum() == 3
    assert spans.first_of_owner(np.array([0, 0, 1, 1, 1])).sum() == 5


def expected(rows, good, toxic):
    seen, judged = {}, []
    for doc_id, source, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        n, t = words(text), text or ""
        tests = (
            len(n) < LIMITS.words,
            100 * len(set(n)) < LIMITS.distinct * len(n),
            100 * len(re.findall("[A-Z]", t)) > LIMITS.capitals * len(t),
            re.search("[#$%&*|]", t) is not None,
            t in seen,
        )
        seen[t] = doc_id
        judged.append((source or "", {f for f, failed in zip(FILTERS, tests, strict=True) if failed}, doc_id in good, doc_id in toxic))
    found, totals = {}, {}
    for part in {j[0] for j in judged}:
        mine = [j for j in judged if j[0] == part]
        for order in permutations(FILTERS):
            left = mine
            for step, name in enumerate(order):
                gone = [j for j in left if name in j[1]]
                left = [j for j in left if name not in j[1]]
                redundant = sum(name in j[1] for j in mine) - len(gone)
                alone = sum(j[1] == {name} for j in mine)
                found[part, "".join(order), step + 1] = (len(left), len(gone), redundant, alone, sum(j[2] for j in gone), sum(j[3] for j in gone))
                totals[part, name] = totals.get((part, name), 0) + len(gone)
    return {key: (*row, totals[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


def test_every_order_and_step(spark):
    rows = [(i, None if i % 5 == 0 else f"s{i % 2}", t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, source string, text string, fails int, part string").repartition(4)
    labels = spark.createDataFrame([(2, 1, 0), (3, 1, 1), (7, None, 1), (7, 1, None), (99, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in audit(docs, labels, LIMITS).collect()}
    assert len(found) == 3 * 600
    assert found == expected(rows, good={2, 3, 7}, toxic={3, 7})


def test_no_documents_have_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit(docs, labels).count() == 0
