"""Finding personal data: the patterns against their plain form, very long texts, and the field."""

import random
import re
import time

import pytest

from sweetledger.llm import private

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = [(m.start(), i, m.end()) for i, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if private._holds(kind, m[0])]
    return [(list(PLAIN)[i], a, b) for a, i, b in sorted(found)]


def test_patterns_find_what_their_plain_form_finds():
    rng = random.Random(2)
    pieces = ["a", "b1", "@", "@", ".", ".", "-", "_", "+", " ", "1", "25", "4539148803436467", "10.0.0.1", "x@y.z", "(", "é", "%"]
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 25)))
        assert private.pattern_spans(text) == plain_spans(text), text


# Made-up text of the kinds that take long when every character is a new start.
@pytest.mark.parametrize("text", ["x" * 1_000_000 + " a@b.example", "7" * 1_000_000 + " @", "10.0.0.1 - ok\n" * 20_000], ids=["letters", "digits", "addresses"])
def test_very_long_texts_take_seconds(text):
    start = time.monotonic()
    spans = private.pattern_spans(text)
    found = private.regions(text, spans)
    assert time.monotonic() - start < 20
    assert found and len(spans) in (0, 1, 20_000)


def test_the_field_finds_a_phone_number_without_its_country_code(spark):
    rng = random.Random(1)
    # Made-up contact lines; the last ones have no country code, so no pattern fits.
    full = [f"please call +1 (555) {rng.randrange(100, 999)}-{rng.randrange(1000, 9999)} before noon" for _ in range(300)]
    years = [f"the year {rng.randrange(1900, 2030)} was fine and {rng.randrange(2, 90)} came" for _ in range(300)]
    short = [f"please call (555) {rng.randrange(100, 999)}-{rng.randrange(1000, 9999)} before noon" for _ in range(20)]
    docs = spark.createDataFrame([(t,) for t in [*full, *years, *short, None, ""]], "text string")
    found = {r.text: (r.base_spans, r.spans) for r in private.find(docs).collect()}
    assert all("phone" in found[t][0] for t in full)
    assert sum("phone" in found[t][1] for t in short) >= 15 and not any(found[t][0] for t in short)
    assert sum(found[t][1] != "" for t in years) <= 6
    assert found[None] == found[""] == ("", "")


def test_no_texts(spark):
    assert private.find(spark.createDataFrame([], "text string")).count() == 0
