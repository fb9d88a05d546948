"""The Merkle tree against one built level by level in plain Python."""

from hashlib import sha256

import pytest

from sweetledger.llm.manifest import COLUMNS, SLOTS, verify

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, rank int, tree string"


def h(*inputs):
    return sha256("".join(inputs).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([h(*found[-1][i : i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def siblings(tree, i):
    return [(i >> k & 1, (level[i >> k ^ 1 : (i >> k ^ 1) + 1] or [None])[0]) for k, level in enumerate(tree[:-1])]


def expected(rows, changed=()):
    """doc_id to the row that ``verify`` returns; ``changed`` has rows of the copy by doc_id."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: levels([leaf(r) for r in sorted(rows) if r[2] == x]) for x in langs}
    top, found = levels([trees[x][-1][0] for x in langs]), {}
    for k, lang in enumerate(langs):
        for i, row in enumerate(r for r in sorted(rows) if r[2] == lang):
            path = siblings(trees[lang], i) + siblings(top, k)
            node = leaf(dict(changed).get(row[0], row))
            for right, other in path:
                node = h(node) if other is None else h(other, node) if right else h(node, other)
            proof = h(*(other for _, other in path if other))
            found[row[0]] = (row[0], trees[lang][0][i], trees[lang][-1][0], top[-1][0], proof, node, node == top[-1][0])
    return found


def table(spark, rows):
    return spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("count", [1, 2, 7, SLOTS + 3])
def test_proofs_of_every_row(spark, count):
    rows = [(i * 37 - 50, None if i % 3 else "s", ("en", "é", None)[(i > 0) * (i % 11 == 0) + (i % 17 == 1)], i, f"text {i}") for i in range(count)]
    changed = {r[0]: (*r[:3], r[3] + 1, r[4]) for r in rows[::5]}
    copy = table(spark, [changed.get(r[0], r) for r in rows])
    assert {r.doc_id: tuple(r) for r in verify(table(spark, rows), copy).collect()} == expected(rows, changed)


def test_ids_from_end_to_end_of_their_range(spark):
    ids = [-(2**63) + 1, -(2**40), -1, 0, 63, 64, 2**22, 2**40, 2**63 - 1]
    rows = [(i, "s", "en", 1, None) for i in ids]
    assert {r.doc_id: tuple(r) for r in verify(table(spark, rows), table(spark, rows)).collect()} == expected(rows)


def test_repeated_missing_and_unknown_rows(spark):
    rows = [(1, "s", "en", 1, "a"), (2, "s", "en", 1, ""), (2, "s", "en", 1, ""), (3, "s", "en", 1, "c"), (3, "s", "en", 1, "other"), (None, "s", "en", 1, "d")]
    copy = [*rows, (9, "s", "en", 1, "new"), (1, "s", "de", 1, "a")]
    found = [(r.doc_id, r.verified, r.leaf is None) for r in verify(table(spark, rows), table(spark, copy)).collect()]
    assert len(found) == len(copy)
    assert found.count((2, True, False)) == 2 and found.count((3, True, False)) == found.count((3, False, False)) == 1
    assert (None, True, False) in found and (9, False, True) in found and (1, False, True) in found


def test_an_empty_table(spark):
    assert verify(table(spark, []), table(spark, [])).count() == 0
    assert [r.verified for r in verify(table(spark, []), table(spark, [(1, "s", "en", 1, "a")])).collect()] == [False]


def test_fields_do_not_run_into_each_other():
    assert COLUMNS[0] == "doc_id" and leaf((1, "ab", "c", 1, None)) != leaf((1, "a", "bc", 1, None))
