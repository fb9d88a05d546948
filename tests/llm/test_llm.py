"""The text operators on small made-up rows, against plain Python where that can state the result."""

import os
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sweetledger.llm import caps, exact, mixing, packing, private, rans, repeats, simhash, textarrays, tokenfile, toxicity, urls

SCHEMA = "doc_id long, text string, source string, row_count int, likely string"
WORDS = [f"w{i}" for i in range(400)]
PASSAGE = " ".join(WORDS[:60])
TEXTS = [
    None,
    "",
    " \t\n",
    "Hello World again and again",
    "hello world again and again",
    "éCOLE é",
    "École é",
    PASSAGE + " tail one two",
    "head\n" + PASSAGE,
    " ".join(WORDS * 8),
    " ".join(reversed(WORDS)),
    " ".join(reversed(WORDS)) + " more",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, one repeated row, and columns whose names the operators use themselves."""
    rows = [(i, t, None if i == 3 else f"s{i % 3}", i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def filed(docs, tmp_path_factory, spark):
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    docs.write.parquet(path)
    return spark.read.parquet(path)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_copies_keep_the_largest_id(docs, spark):
    found = exact.copy_groups(docs).collect()
    assert len(found) == len(TEXTS) + 1
    by_id = {r.doc_id: (r.keep_id, r.group_size) for r in found}
    assert by_id[0] == by_id[1] == (1, 2) and by_id[3] == by_id[4] == (4, 3)
    assert by_id[5] == (5, 1)  # only A-Z lose their case
    assert sum(r.kept for r in found) == exact.without_copies(docs).count() == 10
    assert exact.copy_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_duplicates_match_all_pairs(docs, spark):
    found = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: r.fingerprint & (2**64 - 1) for r in found}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in found} == group
    assert prints[0] == prints[2] == 0 and len(found) == len(TEXTS) + 1
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_duplicates_spare_other_texts_with_their_id(spark):
    rows = [(1, TEXTS[9]), (2, TEXTS[9] + " more"), (2, "a text of its own that nothing else is like"), (None, TEXTS[9])]
    found = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {rows[0], rows[2], rows[3]}


def test_repeated_passages_match_brute_force(filed):
    rows = [r.text for r in filed.collect()]
    seen = {}
    for text in rows:
        w = words(text)
        for i in range(len(w) - 34):
            seen[tuple(w[i : i + 35])] = seen.get(tuple(w[i : i + 35]), 0) + 1
    expected = []
    for text in rows:
        w = words(text)
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    found = repeats.without_repeats(filed).collect()
    assert sorted((r.n_words, r.n_removed, r.text) for r in found) == sorted(expected)


def test_repeated_passages_in_many_ranges(filed, monkeypatch):
    expected = sorted(map(tuple, repeats.without_repeats(filed).collect()))
    for name, value in {"TEXT_PER_RANGE": 1500, "PASSAGES_PER_RANGE": 400, "FAN": 3}.items():
        monkeypatch.setattr(repeats, name, value)
    assert repeats.Ranges.at_least(10) == repeats.Ranges(3, 3)
    assert sorted(map(tuple, repeats.without_repeats(filed).collect())) == expected


def test_blobs_grow_with_the_text(spark, monkeypatch):
    monkeypatch.setattr(repeats, "FAN", 4)
    rng, none = np.random.default_rng(2), (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32))
    for parts in (16, 64):
        ranges, rows = repeats.Ranges.at_least(parts), []
        for i in range(16 * parts):
            rows += ranges.split(1, 0, i, np.sort(rng.integers(0, 2**64, 100, np.uint64)), none, np.uint32)
        further = repeats._split_further(spark.createDataFrame(rows, repeats.SENT), ranges, np.uint32)
        sent = further.agg(F.count(F.lit(1)), F.sum(F.octet_length("probes")), F.countDistinct("part")).first()
        assert len(rows) <= 4 * 16 * parts and sent[0] <= 4 * 4 * parts
        assert (sent[1], sent[2]) == (16 * parts * 100 * 4, parts)


def test_passages_with_other_long_words_stay(spark):
    # Two made-up words of 2,048 letters, built so that sums of powers cannot tell them apart.
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    rows = [(i, " ".join([*WORDS[:20], word, *WORDS[20:40]])) for i, word in enumerate([one, other])]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.n_removed for r in found.collect()} == {0}


def test_repeated_passages_survive_another_split_of_the_files(filed, spark):
    expected = sorted(map(tuple, repeats.without_repeats(filed).collect()))
    setting = "spark.sql.files.minPartitionNum"
    try:
        spark.conf.set(setting, "1")
        found = repeats.without_repeats(filed)
        spark.conf.set(setting, "64")
        assert sorted(map(tuple, found.collect())) == expected
    finally:
        spark.conf.unset(setting)


def test_mix_meets_targets_and_reruns_agree(docs, spark):
    rows = [(i, "a b c d", f"s{i % 4}") for i in range(4000)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(many).collect()
    assert found and sorted(found) == sorted(mixing.mix(many.repartition(5)).collect())
    total = {}
    for r in found:
        assert r.taken <= 3 * r.size
        total.setdefault(r.target, []).append(r.taken)
    assert all(abs(sum(t) / (target * (len(t) // 1000)) - 1) < 0.01 for target, t in total.items())
    assert mixing.mix(docs).count() == len(TEXTS) + 1
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0


def test_longer_texts_are_sampled_as_often_as_their_odds_say(spark):
    text = {4: "a b c d", 64: "a b c d " * 16}
    rows = [(i, text[64 if i % 8 == 0 else 4], "s0" if i < 16000 else "s1") for i in range(32000)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1.0, 3.0), per_doubling=1.2)
    copies = found.groupBy((F.col("target") > F.col("source_size")).alias("grows"), "size").agg(F.avg("copies").alias("copies"))
    share = {(r.grows, r["size"]): r.copies for r in copies.collect()}
    # s0 keeps half of its words, s1 gets one and a half times its own.
    scale = 0.5 * (7 * 4 + 64) / (7 * 4 + 64 * 1.2**4)
    for grows in (False, True):
        assert share[grows, 4] - grows == pytest.approx(scale, abs=0.02)
        assert share[grows, 64] - grows == pytest.approx(scale * 1.2**4, abs=0.03)


def test_sure_texts_leave_the_sample_to_the_others(spark):
    rows = [(i, "a " * (1024 if i % 512 == 0 else 1), "s") for i in range(8192)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs, share=0.9, per_doubling=2.0).collect()
    assert all(r.copies == 1 for r in found if r["size"] == 1024)
    assert sum(r.taken for r in found) == pytest.approx(found[0].target, abs=1)


def test_stages_keep_columns_whatever_their_names(spark):
    own = ["_row_", "_row_no", "_LIKELY_", "_at_", "_bits_", "_bucket_", "_copies_", "_copy_", "_likely", "a.b"]
    rows = [(i, f"text number {i} of {'these those all'.split()[i % 3]}", "s", *[f"own {i}"] * len(own)) for i in (1, 2, 3)]
    docs = spark.createDataFrame([*rows, (0, rows[0][1], *rows[0][2:])], ["doc_id", "text", "source", *own])
    for kept in (exact.without_copies(docs), simhash.without_near_duplicates(docs, most_bits=0), mixing.mixed_rows(docs)):
        assert kept.columns == docs.columns
        assert all(set(r[3:]) == {r[3]} and r[3].startswith("own") for r in kept.collect())


def test_parts_of_the_input_do_not_change_words_and_grams(monkeypatch):
    texts = pa.array([*TEXTS, "é" * 50, "end"])
    whole = toxicity.word_rows(texts)
    monkeypatch.setattr(textarrays, "HASHED_AT_ONCE", 7)
    monkeypatch.setattr(toxicity, "WORDS_AT_ONCE", 3)
    parts = toxicity.word_rows(texts)
    for name in ("word", "grams", "many", "which", "first"):
        assert getattr(parts, name).tolist() == getattr(whole, name).tolist()


def test_word_rows_take_bounded_memory():
    texts = pa.array([" ".join(f"word{i * 7919 % 300_000}" for i in range(a, a + 10_000)) for a in range(0, 1_000_000, 10_000)])
    tracemalloc.start()
    toxicity.word_rows(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25 * texts.nbytes


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found["a"] == 30 and found["b"] == pytest.approx(1980 * 2 / 3) and found[None] == pytest.approx(660)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
def test_token_files_and_packing_round_trip(docs, spark, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: plain.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    tokenfile.write_tokens(docs, str(tmp_path / "tokens"))
    at = 0
    for r in sorted(tokenfile.read_tokens(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start):
        assert r.start == at and np.frombuffer(r.ids, "<u4").tolist() == [*ids[r.doc_id], 1]
        at += len(r.ids) // 4
    pieces = sorted(packing.pack(docs, length=64).collect(), key=lambda r: (r.sequence_id, r.offset))
    place = 0
    for r in pieces:
        assert r.sequence_id * 64 + r.offset == place and r.ids_crc32 == zlib.crc32(r.ids)
        assert np.frombuffer(r.ids, "<u4").tolist() == [*ids[r.doc_id], 2][r.start : r.start + r.length]
        place += r.length
    assert place == at
    assert packing.pack(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 65, 300_000])
def test_coder_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.4, n), 40_000).astype(np.uint32)
    table = rans.Table.of_counts(np.bincount(ids, minlength=2))
    block = rans.encode(ids, table)
    assert (rans.decode(n, block, table, table.ids_by_slot()) == ids).all()
    if n > 262_144:
        assert (rans.decode(n, block, table, table.ids_by_slot(), checkpoint=1) == ids[262_144:]).all()


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(60, 64))
    x = np.concatenate([base, base[:30] + rng.normal(scale=0.15, size=(30, 64)), base[:5]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    odd = [None, [0.0] * 64, [0.0] * 64, [float("nan")] * 64, [1.0], []]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    found = sorted(caps.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect())
    assert sum(r.n_links for r in found) >= 0.99 * links.sum() > 0
    assert all(r.n_links <= n for r, n in zip(found, links, strict=False))
    assert all(r.n_links == 0 and r.component_id == r.vec_id for r in found[len(x) :])


def test_longest_url_rule_wins(spark):
    rows = ["http://A.example.net/en/1", "https://x.net/?q", "http://net", "http://b.example.com/de/x#y", "http://notexample.com/de/", None, "mailto:x", "x://w.org/fr/"]
    found = urls.judge(spark.createDataFrame([(u,) for u in rows], "url string"), urls.RULES).collect()
    assert [r.rule for r in found] == ["example.net/en/", "net/", None, "example.com/de/", None, None, None, "org/fr/"]
    assert [r.verdict for r in found] == ["allow", "block", "allow", "block", "allow", "allow", "allow", "allow"]
    assert (found[0].host, found[0].path, found[5].host) == ("a.example.net", "/en/1", "")


def test_url_rule_may_end_inside_a_token(spark):
    rows = ["http://example.com/deutsch", "http://example.com/de", "http://example.com/fr", "http://example.com/"]
    found = urls.judge(spark.createDataFrame([(u,) for u in rows], "url string"), [("example.com/de", "block")]).collect()
    assert [r.verdict for r in found] == ["block", "block", "allow", "allow"]


def test_private_data_patterns(spark):
    # Made-up contact data for the test.
    text = "é mail jo.b@ex.example.com, 10.0.0.1 or 999.1.1.1, card 4539 1488 0343 6467, ring +1 (555) 010-2030."
    rows = [(text,), (None,), ("",), ("plain words",)] + [(f"call +1 (555) 010-{i} or x{i}@ex.example.com",) for i in range(1000, 1040)]
    found = private.find(spark.createDataFrame(rows, "text string")).collect()
    base = found[0].base_spans.split(",")
    assert [s.split(":")[0] for s in base] == ["email", "ip", "card", "phone"]
    kind, a, b = base[0].split(":")
    assert text[int(a) : int(b)] == "jo.b@ex.example.com"
    assert set(base) <= set(found[0].spans.split(",")) and found[1].spans == found[3].spans == ""


def test_toxicity_on_held_out_texts():
    # Made-up insults among made-up words.
    rng = np.random.default_rng(1)
    bad = ["zorkhead", "zorkface", "grimpo"]
    texts, label = [], []
    for i in range(600):
        w = [f"{a}{b}" for a, b in zip(rng.choice(["ta", "mi", "ro", "ne"], 90), rng.choice(["la", "ku", "di", "so", "pe"], 90), strict=True)]
        if i % 3 == 0:
            w[int(rng.integers(90))] = str(rng.choice(bad))
        texts.append(" ".join(w))
        label.append(int(i % 3 == 0))
    label = np.array(label)
    network = toxicity.fit(pa.array(texts[:450]), label[:450])
    scores = network.text_scores(toxicity.word_rows(pa.array([*texts[450:], "", None])))
    assert ((scores[:150] >= 0.7) == label[450:]).mean() > 0.95 and scores[150:].tolist() == [0, 0]


def test_toxicity_learns_from_thousands_of_labels(spark):
    # Made-up insults among made-up words; the second one is in the last third of the sample only.
    ids = spark.range(6000).withColumnRenamed("id", "doc_id").filter(~toxicity.held_out(F.col("doc_id")))
    ordered = [r.doc_id for r in ids.orderBy(F.xxhash64("doc_id")).collect()]
    rows = []
    for i, doc_id in enumerate(ordered):
        bad = "zorkhead" if i < 2600 else "grimpo"
        rows.append((doc_id, f"tala miku {bad if i % 2 else 'rodi'} nepe soku", i % 2))
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    network = toxicity.trained(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    scores = network.text_scores(toxicity.word_rows(pa.array(["tala miku grimpo nepe soku", "tala miku rodi nepe soku"])))
    assert scores[0] >= toxicity.THRESHOLD > scores[1]
